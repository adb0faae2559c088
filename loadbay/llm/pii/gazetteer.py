"""Gazetteer of common name and address words in English, German, French and Spanish."""

# Common given names.
GIVEN_NAMES = (
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles
    Claire Daniel David Elena Elizabeth Emily Emma Fatima François Hans Isabel Jacques James Jane
    Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas
    Manuel Maria Marie Mark Mary María Michael Michel Mohammed Monika Nathalie Nicolas Olivia Pablo
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei
    William""".split()
)

# Honorifics.
TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Street types that follow or precede the street name.
STREET_SUFFIXES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
STREET_PREFIXES = "Avenida Calle Chemin Paseo Plaza Rue".split()
# Endings of German street names, which are written as one word.
STREET_ENDINGS = ("allee", "gasse", "platz", "strasse", "straße", "weg")
