"""Small English word lists and a dish dictionary, written for this library so that reviews are the only required input.

They cover the most common words in restaurant reviews. Published lexicons have far better coverage; import those when
available.
"""

from pyspark.sql import DataFrame, SparkSession

from platewise.placement import create_local_df
from platewise.sources.lexicons import (
    BOOSTER,
    CONTRAST,
    DAMPENER,
    HEDGE,
    IDIOM,
    MULTIPLIER,
    NEGATOR,
)
from platewise.sources.schemas import SCHEMAS

STOP_WORDS = """
    a about after all also an and are as at be been but by came did do for from had has have he her here his i if in is
    it its me my of on or our she so that the their them then there they this to us was we were what when which with you
""".split()

# Opinion words grouped by valence. Polarity and subjectivity are derived from the valence.
WORDS_BY_VALENCE = {
    3.2: "amazing best excellent exceptional fantastic heavenly incredible outstanding perfect superb wonderful",
    2.5: "beautiful brilliant delicious delightful favourite favorite great impressive love loved lovely :) :d",
    1.8: "attentive cosy cozy enjoyed fresh friendly generous good happy helpful nice recommend tasty welcoming",
    1.0: "affordable clean crisp crispy decent fair fine juicy liked pleasant polite prompt quick tender worth",
    -1.0: "cold cramped dry forgettable loud lukewarm meh noisy pricey salty slow tough watery",
    -1.8: "bland burnt careless greasy mediocre overcooked overpriced poor soggy stale tasteless undercooked wrong",
    -2.5: "avoid bad dirty disappointed disappointing hated nasty rude unfriendly unpleasant waste :(",
    -3.2: "appalling awful disgusting dreadful filthy horrible inedible revolting rotten terrible worst",
}

RULE_WORDS = {
    NEGATOR: "cannot n't neither never no nor not nothing without",
    BOOSTER: "absolutely extremely incredibly really so totally truly utterly very",
    DAMPENER: "barely fairly mildly slightly somewhat",
    CONTRAST: "but however",
}
MODIFIER_INTENSITY = {BOOSTER: 1.3, DAMPENER: 0.7}

# Maps each dish to its additional keywords. An ambiguous query resolves to the dish listed first.
DISHES = {
    "barbecue": ["bbq", "brisket", "spare ribs"],
    "bread": ["baguette", "focaccia", "sourdough"],
    "burger": [],
    "burrito": ["enchilada", "quesadilla"],
    "cheesecake": [],
    "coffee": ["cortado", "espresso", "flat white"],
    "curry": ["curries", "korma", "vindaloo"],
    "dumpling": ["gyoza", "pierogi", "wonton"],
    "falafel": ["hummus"],
    "fish": ["haddock", "salmon", "trout"],
    "ice cream": ["gelato", "sorbet"],
    "noodle": ["pad thai", "udon"],
    "omelette": ["frittata", "omelet"],
    "pancake": ["crepe", "waffle"],
    "pasta": ["gnocchi", "lasagne", "ravioli"],
    "pie": ["quiche"],
    "pizza": ["calzone"],
    "risotto": ["paella"],
    "salad": ["coleslaw"],
    "shellfish": ["mussel", "oyster", "prawn", "scallop"],
    "soup": ["bisque", "chowder", "gazpacho"],
    "steak": ["ribeye", "sirloin"],
    "sushi": ["nigiri", "sashimi"],
    "taco": [],
}
# Fixed phrases. A multiplier of 1 only prevents the phrase's words from affecting the score individually.
PHRASES = {
    IDIOM: {
        "cut the mustard": 2.0,
        "hit the spot": 2.5,
        "the bomb": 3.0,
        "to die for": 3.0,
        "yeah right": -2.0,
    },
    HEDGE: {"just enough": -0.293, "kind of": -0.293, "sort of": -0.293},
    MULTIPLIER: {
        "at least": 1.0,
        "least": -0.74,
        "never so": 1.5,
        "never this": 1.5,
        "very least": 1.0,
    },
}
NOUNS = "dessert dish drink flavour flavor meal order plate portion price sauce server side table waiter".split()

_VALENCES = [
    (word, valence)
    for valence, words in WORDS_BY_VALENCE.items()
    for word in words.split()
]
_ROLES = [(word, role) for role, words in RULE_WORDS.items() for word in words.split()]
STARTER_ROWS = {
    "stop_words": [(word,) for word in STOP_WORDS],
    "lemmas": [
        (
            (
                noun[:-1] + "ies"
                if noun.endswith("y")
                else noun + ("es" if noun.endswith("sh") else "s")
            ),
            noun,
        )
        for noun in [*NOUNS, *DISHES]
        if noun.isalpha()
    ],
    "valence_lexicon": _VALENCES,
    "rule_words": _ROLES,
    "polarity_lexicon": [
        *(
            (word, 1, valence / 4, 0.5 + abs(valence) / 8, 1.0, False)
            for word, valence in _VALENCES
            if word.isalpha()
        ),
        *(
            (word, 1, 0.0, 0.3, MODIFIER_INTENSITY[role], True)
            for word, role in _ROLES
            if role in MODIFIER_INTENSITY
        ),
    ],
    "food_keywords": [
        (dish, order, [dish, *terms])
        for order, (dish, terms) in enumerate(DISHES.items(), 1)
    ],
    "name_rules": [],
    "special_phrases": [
        (phrase, kind, value)
        for kind, entries in PHRASES.items()
        for phrase, value in entries.items()
    ],
}
WORD_LISTS = tuple(STARTER_ROWS)


def load_starter_list(spark: SparkSession, name: str) -> DataFrame:
    """Load the built-in version of one of the `WORD_LISTS`."""
    return create_local_df(spark, STARTER_ROWS[name], SCHEMAS[name])
