"""The warehouse jobs (staging, dimensions, fact, checks, publication) and the
questions answered over the star."""
