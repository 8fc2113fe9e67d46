"""Makes the repository root importable for the test suite (``tripmart`` and ``tests``)."""
