"""Pages whose lines are labelled one by one: ``+`` marks content, ``-`` boilerplate.

The pages are written for this library. Each mixes both kinds, as saved web pages do:
menus, notices and footers around an article, with short lines inside the article
and whole sentences among the notices.
"""

from __future__ import annotations

PAGES = """
- Home | News | Sport | Weather
- Sign in
+ Ferry service returns to the north shore
+ After eleven months of repairs, the small car ferry between the harbour and the north shore will run again from Monday.
+ The boat takes nine cars and leaves every forty minutes. Islanders had been driving around the bay, which takes two hours.
+ "We missed it."
+ Tickets can be bought on board, and bicycles travel free until the end of the summer.
- Share | Print | Save
- More news
- Subscribe to our newsletter
- © 2021 All rights reserved

- Skip to content
- Recipes
- Shop
- My account
+ Bean soup for cold evenings
+ Soak the beans overnight, then rinse them well and cover them with fresh water in a heavy pot.
+ Add an onion, two carrots and a bay leaf, and let everything simmer for an hour and a half without salt.
+ Now season it.
+ The soup tastes better on the second day, when the beans have thickened it, so make more than you need.
- We use cookies to improve your experience.
- Accept | Decline
- Terms | Privacy | Contact

- Menu
- Search
- Log in | Register
+ The clock tower had not struck for years, and nobody in the village remembered who kept the key.
+ Then one morning in March the hands began to move, slowly at first, as if they were learning the way.
+ "Who is there?" asked the baker.
+ Nobody answered.
+ She climbed the stairs with a lamp in one hand and a rolling pin in the other, and found the door open.
- Next chapter >
- Previous chapter <
- Report a problem
- Tags: story | village | clock

- Forum | Members | FAQ | Rules
- Page 1 2 3 4 > >>
+ My washing machine stops halfway through the programme and shows no error at all. The drum is full of water when it does.
+ Any ideas?
+ Check the filter behind the small flap at the bottom first. Mine was blocked by a coin, and the pump could not empty the drum.
+ That was it, thank you! It took five minutes with a towel on the floor.
- Reply | Quote | Report
- Users online: 14
- Powered by the board software
- Back to top

- Startseite | Politik | Kultur | Sport
- Anmelden
+ Das alte Kino am Marktplatz öffnet im Herbst wieder, diesmal als Genossenschaft mit mehr als dreihundert Mitgliedern.
+ Der Saal wurde von Freiwilligen gestrichen, und die Sessel stammen aus einem Theater, das im vergangenen Jahr schloss.
+ Gezeigt werden vor allem Filme aus der Region.
+ Karten gibt es an der Abendkasse.
- Artikel teilen | Drucken
- Das könnte Sie auch interessieren
- Impressum | Datenschutz | AGB

- Accueil | Boutique | Panier (0)
- Mon compte
+ Le marché du samedi change de place pendant les travaux et s'installe au bord du canal, derrière l'ancienne gare.
+ Les producteurs y vendent leurs légumes de six heures à midi, et un petit café reste ouvert pour les visiteurs.
+ Le stationnement est gratuit.
- Partager | Imprimer
- Suivez-nous
- Mentions légales | Plan du site

- Inicio | Noticias | Contacto
- Buscar
+ La biblioteca del barrio abrirá también los domingos, gracias a un grupo de vecinos que se turnan en el mostrador.
+ Habrá lecturas para niños por la mañana y un taller de reparación de libros por la tarde.
+ La entrada es libre.
- Compartir
- Ver más noticias
- Aviso legal | Cookies

- Products | Support | Downloads | About
- Cart: 0 items
+ Changing the battery of the lamp
+ Turn the lamp over and loosen the two screws with a coin. The lid comes off when you push it towards the switch.
+ Put in the new battery with the plus sign facing up.
+ Close the lid and press the switch for three seconds. The light blinks twice when the lamp is ready.
- Was this page helpful? Yes | No
- Related articles
- Free shipping on orders over $50
- Contact us | Returns | Imprint

- Home > Science > Birds
- Advertisement
+ Swifts spend nearly their whole lives in the air. They eat, drink and even sleep on the wing, and land only to breed.
+ In August they leave for the south, long before the swallows do.
+ Why so early?
+ Their food, small insects high above the ground, becomes rare as soon as the evenings turn cool.
- Advertisement
- Read more | Read more | Read more
- Top 10 bird photos
- Follow us on social media

- Jobs | Events | Map
- Choose language: EN | DE | FR
+ The town council voted on Tuesday to plant two hundred trees along the ring road, most of them limes and maples.
+ The work begins in November and will cost less than planned, because the nursery gives a quarter of the trees for free.
+ Residents can adopt a tree and water it in dry weeks.
- Click here to download the app
- Enter your email address
- Subscribe
- Sitemap | Accessibility | Privacy

- Login | Help
- Advanced search
- Sort by: date | title | author
+ Letters from the lighthouse
+ Dear Anna, the storm has passed and the sea is quiet again, but the boat with the post has not come for three weeks.
+ I read the same two books in turn, and I have begun to draw the birds that rest on the railing.
+ Write soon.
+ The lamp needs oil before the end of the month, so somebody will have to come, whatever the weather does.
- Add to favourites
- 0 comments
- You must be logged in to post a comment.

- Home | Courses | Prices
- Call us: 555 0100
+ How to hold the bow
+ Let the hand hang loosely, then lay the bow across the fingers without gripping it. The thumb is bent and touches the hair.
+ Beginners press too hard, and the sound becomes rough. Let the weight of the arm do the work instead.
+ Practise slowly.
- Book a free lesson now!
- Our teachers | Our rooms | Gift cards
- © 2019 | Imprint | Privacy

- Home | Poems | Authors
- Random poem
+ The ferryman
+ He rows across the morning
+ with nothing in his boat
+ but ropes and last year's almanac
+ and buttons from a coat
+ The river does not ask him
+ what he has come to find
+ It carries what is given
+ and leaves the rest behind
- Next poem
- This site uses cookies. By browsing on, you agree to their use.
- Send us your own poem!
- Imprint

- Kitchen | Garden | Videos
- Print this recipe
+ Plum cake from the tray
+ 500 g flour
+ 80 g sugar
+ a pinch of salt
+ 20 g fresh yeast
+ 1 kg ripe plums
+ Knead everything but the plums into a smooth dough and let it rest for an hour under a cloth.
+ Halve the plums, lay them closely on the dough and bake the cake until their edges turn dark.
- Rate this recipe
- You need an account to save recipes. Sign up now!
- More cakes
- Privacy | Terms

- Walks | Huts | Weather
- Map view
+ Round the three lakes
+ Start at the chapel
+ Bridge over the mill stream
+ Steep path through the larches
+ Upper lake with a view of the glacier
+ Hut, open from June to October
+ The whole round takes five hours, and there is no water between the bridge and the hut.
- Download the track
- All information without guarantee. Please check the weather before you leave.
- Partners
- Newsletter

- Archive | Search | Help
- Font size: A A A
+ Minutes of the allotment society
+ Present: nineteen members
+ New fence along the railway
+ The treasurer reports that the money for the fence is complete, and thanks everyone who helped at the plant sale.
+ Water is turned off on the first of November
+ Keys for the tool shed
+ Whoever still has an old key is asked to hand it in, because the lock will be changed before the winter.
- To the top
- Your browser is out of date. Please update it to view this page correctly.
- Contact
- Legal notice

- Theatre | Music | Dance
- Tickets
+ THE NIGHT PORTER
+ A hotel lobby, long after midnight
+ PORTER. You are late
+ GUEST. The train stood in the snow
+ PORTER. There has been no train since Sunday
+ GUEST. Then I have walked further than I thought
+ He puts down his case, and water runs out of it across the floor.
- Buy the script
- All rights reserved. Performances need the written consent of the publisher.
- Our programme
- Follow us
"""


def labelled_pages() -> list[tuple[str, list[int]]]:
    """(text, label of each line) of every page; 1 is content, 0 boilerplate."""
    pages = [page.split("\n") for page in PAGES.strip().split("\n\n")]
    return [("\n".join(line[2:] for line in page), [int(line[0] == "+") for line in page]) for page in pages]
