"""Readers that convert word lists from their published formats into model input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
)

from platewise.functions.text import strip

# (singular suffix, plural suffix) pairs for English nouns.
PLURAL_ENDINGS = [
    ("", "s"),
    ("s", "ses"),
    ("x", "xes"),
    ("z", "zes"),
    ("ch", "ches"),
    ("sh", "shes"),
    ("y", "ies"),
    ("f", "ves"),
    ("man", "men"),
]
_ADVERB_POS_TAG = "RB"


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read `stop_words` from a text file with one word per line."""
    return (
        spark.read.text(path)
        .select(lower(strip(col("value"))).alias("word"))
        .where("word != ''")
    )


def read_valence_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read `valence_lexicon` from tab-separated lines that start with a token and its mean rating.

    Tokens are lowercased, and the ratings of any duplicates are averaged.
    """
    fields = split("value", "\t")
    lines = spark.read.text(path).where(size(fields) > 1)
    valences = lines.groupBy(lower(fields[0]).alias("word")).agg(
        avg(fields[1].cast("double")).alias("valence")
    )
    return valences.where("valence != 0")


def read_rule_words(spark: SparkSession, path: str) -> DataFrame:
    """Read `rule_words` from CSV rows of `word,role`."""
    return spark.read.csv(path, "word string, role string", mode="FAILFAST")


def read_polarity_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read `polarity_lexicon` from XML with one `<word form pos polarity subjectivity intensity/>` per sense.

    Adverbs are flagged as modifiers.
    """
    xml_schema = "_form string, _pos string, _polarity double, _subjectivity double, _intensity double"
    elements = spark.read.xml(path, rowTag="word", schema=xml_schema, mode="FAILFAST")
    sense = struct(
        coalesce("_polarity", lit(0.0)).alias("polarity"),
        coalesce("_subjectivity", lit(0.0)).alias("subjectivity"),
        coalesce("_intensity", lit(1.0)).alias("intensity"),
        col("_pos").eqNullSafe(_ADVERB_POS_TAG).alias("is_modifier"),
    )
    words = elements.groupBy(lower("_form").alias("word")).agg(
        sort_array(collect_list(sense)).alias("senses")
    )
    indexed_senses = words.select("word", posexplode("senses").alias("index", "values"))
    return indexed_senses.select("word", (col("index") + 1).alias("sense"), "values.*")


def read_lemmas(spark: SparkSession, path: str) -> DataFrame:
    """Read `lemmas` from a WordNet folder containing `index.noun` (nouns) and `noun.exc` (irregular forms).

    Regular plurals are generated from suffix rules, unless they collide with an irregular form. A word with several
    candidate lemmas, possibly including itself, maps to the shortest.
    """
    fields = split("value", " ")
    lemma = col("lemma")
    nouns = (
        spark.read.text(f"{path}/index.noun")
        .select(fields[0].alias("lemma"))
        .where(lemma.rlike(r"^\p{L}+$"))
    )
    irregular = spark.read.text(f"{path}/noun.exc").select(
        fields[0].alias("word"),
        explode(F.slice(fields, 2, size(fields))).alias("lemma"),
    )
    plurals = array(
        *(
            regexp_replace(lemma, f"{suffix}$", plural)
            for suffix, plural in PLURAL_ENDINGS
        )
    )
    regular = nouns.select(explode(plurals).alias("word"), lemma).join(
        irregular, "word", "left_anti"
    )
    forms = regular.unionByName(irregular.join(nouns, "lemma")).unionByName(
        nouns.withColumn("word", lemma)
    )
    shortest_lemmas = forms.groupBy("word").agg(
        min_by(lemma, struct(length(lemma), lemma)).alias("lemma")
    )
    return shortest_lemmas.where("word != lemma")


def read_food_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read `food_keywords` from a JSON object that maps each dish to its terms, preserving dish order."""
    dishes = from_json("value", "map<string,array<string>>", {"mode": "FAILFAST"})
    entries = spark.read.text(path, wholetext=True).select(
        posexplode(dishes).alias("index", "food", "terms")
    )
    return entries.select(
        "food", (col("index") + 1).cast("long").alias("food_order"), "terms"
    )


def read_name_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read `name_rules` from CSV rows of `rule_order,long_form,short_form`."""
    rules = spark.read.csv(
        path,
        "rule_order bigint, long_form string, short_form string",
        escape='"',
        mode="FAILFAST",
    )
    return rules.fillna({"short_form": ""})


READERS = {
    "stop_words": read_stop_words,
    "lemmas": read_lemmas,
    "valence_lexicon": read_valence_lexicon,
    "rule_words": read_rule_words,
    "polarity_lexicon": read_polarity_lexicon,
    "food_keywords": read_food_keywords,
    "name_rules": read_name_rules,
}
