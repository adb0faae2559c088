"""Stop words for several languages. They are frequent in prose and rare in navigation menus."""

_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer
        er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind so um und von vor war
        wie wir wird zu zum zur über""",
    "en": """a about after all also an and are as at be been but by can for from had has have he her
        his i if in into is it its more no not of on one or our she so than that the their there
        they this to was we were what when which who will with would you""",
    "es": """al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se sin sobre son su sus un una y ya""",
    "fr": """au aux avec ce cette comme dans de des du elle en est et il ils je la le les mais ne
        nous on ou par pas plus pour que qui sa se son sont sur un une vous à""",
    "it": "alla anche che con da dei del della di e gli il in la le ma nel non per si sono un è",
    "nl": "aan als bij dat de die een en het in is maar met niet ook op te van voor zijn",
    "pt": "ao as com da das de do dos e em foi mais na no não o os para por que se um uma é",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
