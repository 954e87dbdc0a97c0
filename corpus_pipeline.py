"""Five-stage pipeline that turns raw documents into packed training chunks.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. All but the last preserve their input columns, regardless
of name, and recompute `n_chars`. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, length, row_number

from platewise.llm.jaccard import JaccardJoin
from platewise.llm.language import fit_language_model
from platewise.llm.packing import assemble_sequences, tokenize_and_split, pack
from platewise.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from platewise.llm.secret_scan import fit_secret_scanner, generate_labelled_samples
from platewise.llm.substrings import remove_repeated_passages
from platewise.llm.tables import PassthroughColumns, column
from platewise.placement import Workspace, skew_aware_join, repartition_if_small, store
from platewise.session import get_session

# Just above the score of a text whose family and language predictions are both at chance level.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null `lang` values with the prediction.

    Null texts and texts without letters are dropped. If there are no language labels to train on, nothing else is
    dropped. Texts are never truncated. Ties between languages are broken by larger margin, then by name.
    Duplicate rows and rows with a null id get no special handling.
    """
    model = fit_language_model(docs)

    def filter_by_language(df: DataFrame) -> DataFrame:
        if not model.languages:
            return df.where(col("text").rlike(r"\p{L}"))
        identified = model.predict(repartition_if_small(df, "doc_id")).where(
            col("score") >= MIN_LANGUAGE_SCORE
        )
        return identified.withColumn("lang", coalesce("lang", "lang_pred"))

    return _apply_preserving_columns(docs, filter_by_language)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Among rows that share an id, the one whose text sorts first in code point order is kept. Rows with a null id are
    all kept, and null, empty and blank texts never count as duplicates. Texts are never truncated. Unless a very
    large number of documents is dropped, only the texts of duplicate ids are shuffled.
    """
    counts_by_id = (
        JaccardJoin().components(docs).groupBy("doc_id", "component_id").count()
    )
    duplicates = counts_by_id.where(
        "doc_id IS NOT NULL AND (doc_id != component_id OR count > 1)"
    )
    keep_flags = store(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS keeps_one")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged = skew_aware_join(df, keep_flags, "doc_id", "left")
        unmatched = flagged.where("keeps_one IS NULL")
        if keep_flags.where("keeps_one").isEmpty():
            return unmatched
        return (
            flagged.where("keeps_one")
            .withColumn("place", row_num)
            .where("place = 1")
            .drop("place")
            .union(unmatched)
        )

    return _apply_preserving_columns(docs, deduplicate)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller id. Drop documents that lose every word.

    Null, empty and blank texts have no words to remove and are kept. Texts are never truncated. Rows that share an
    id are not compared with each other, so duplicate rows are preserved. Rows with a null id are unchanged.
    """
    return _apply_preserving_columns(
        docs,
        lambda df: remove_repeated_passages(df).where(
            "n_removed < greatest(n_words, 1)"
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential, in texts of any length. Overlapping spans are merged into one mask.

    All rows are kept, including duplicates and rows with a null id. Texts without credentials, including null and
    empty ones, are unchanged.
    """
    return _apply_preserving_columns(
        docs, fit_secret_scanner(generate_labelled_samples(docs)).redact
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a sequence of at most 4096 tokens.

    A null or empty text yields one chunk with only the end-of-document id; long texts are split as needed. Ties
    between chunks of equal length are broken by a hash of the id. Duplicate rows and rows with a null id each get
    their own position. Columns other than `doc_id` and `text` are ignored.
    """
    return pack(tokenize_and_split(docs, WORD_TOKENIZER, END_OF_DOCUMENT, by_word=True))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's `documents` table. Each result is kept as Parquet until the next is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    workspace = Workspace(spark)
    for _, stage in PIPELINE_STAGES:
        previous_workspace = workspace
        workspace = Workspace(spark)
        with previous_workspace:
            docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with only the id, text and language exposed, so it cannot overwrite the other columns."""
    core_cols = [
        name for name in docs.columns if name.lower() in ("doc_id", "text", "lang")
    ]
    passthrough = PassthroughColumns(docs, "doc_id", "text", "lang")
    result = transform(docs.select(*core_cols, *passthrough.stowed())).select(
        *core_cols, *passthrough.restored()
    )
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", length("text").cast("long"))
    return result.select(*map(column, docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
