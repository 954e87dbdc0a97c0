"""Named queries that run the corpus operators on full tables and return digests of their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from platewise.llm import bpe, chat
from platewise.llm.inner_products import top_inner_products
from platewise.llm.jaccard import JaccardJoin
from platewise.llm.language import fit_language_model
from platewise.llm.mixing import Mixer
from platewise.llm.neighbours import nearest_neighbours
from platewise.llm.packing import tokenize_and_split, pack
from platewise.llm.periodic_runs import collapse_runs
from platewise.llm.secret_scan import (
    PATTERNS,
    fit_secret_scanner,
    generate_labelled_samples,
)
from platewise.llm.segments import TOKEN_DTYPE
from platewise.llm.sharding import shuffle_into_shards
from platewise.llm.substrings import remove_repeated_passages
from platewise.llm.trie import ending_digests, prefix_trie
from platewise.operators.ordering import with_position
from platewise.placement import Workspace, short_lived_results, repartition_if_small

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]
MIXER = Mixer(scale=1.5, max_epochs=2)


def conversation_digests(
    turns: DataFrame, segment_bytes: int = chat.SEGMENT_BYTES
) -> DataFrame:
    """Format plain-text conversations, parse them back, and return counts and digests of the result.

    Long conversations are formatted and parsed in segments across multiple tasks. Only the input text for each of the
    two digests is then concatenated, because Spark cannot hash a value incrementally.
    """

    def format_and_parse(
        turns_df: DataFrame, turns_per_segment: Column | None = None
    ) -> DataFrame:
        lines = transform(
            "turns",
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        )
        formatted = chat.format_conversations(
            turns_df, turns_per_segment=turns_per_segment
        )
        return chat.parse_conversations(formatted).withColumns(
            {
                "n_turns": size("turns").cast("long"),
                "turns_text": array_join(lines, ""),
                "loss_chars": length("loss_text").cast("long"),
                "formatted_chars": length("formatted").cast("long"),
            }
        )

    kinds = ["turns", "loss"]
    count_cols = ["n_turns", "loss_chars", "formatted_chars"]
    short_df, long_df = chat.split_by_size(chat.as_text_parts(turns), segment_bytes)
    digests = format_and_parse(short_df).withColumns(
        {f"{kind}_sha256": _sha256(col(f"{kind}_text")) for kind in kinds}
    )
    digests = digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    if long_df is None:
        return digests
    segments = format_and_parse(long_df, col("turns_per_segment"))
    texts = segments.unpivot(
        ["conv_id", "segment", *count_cols],
        [f"{kind}_text" for kind in kinds],
        "kind",
        "text",
    )
    full_text = concat_ws(
        "", sort_array(collect_list(struct("segment", "text")))["text"]
    )
    hashed = texts.groupBy("conv_id", "kind").agg(
        _sha256(full_text).alias("digest"), *(F.sum(c).alias(c) for c in count_cols)
    )
    digest_cols = [
        F.max(when(col("kind") == f"{kind}_text", col("digest"))).alias(
            f"{kind}_sha256"
        )
        for kind in kinds
    ]
    return digests.unionByName(
        hashed.groupBy("conv_id").agg(
            *digest_cols, *(F.max(c).alias(c) for c in count_cols)
        )
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's placement."""
    pieces = tokenize_and_split(
        _read_documents(spark, sf_dir), WORD_TOKENIZER, END_OF_DOCUMENT, by_word=True
    )
    packed = pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(_read_table(spark, sf_dir, "documents").where(~held_out))
    return model.predict(_read_documents(spark, sf_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256")
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(_read_documents(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, sf_dir), BYTE_TOKENIZER).select(
        "doc_id",
        (length("packed_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, return the five others with the highest inner product after quantisation."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, scale=256)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the fixed-pattern matches, plus all spans."""
    scanner = fit_secret_scanner(
        generate_labelled_samples(_read_table(spark, sf_dir, "documents"))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scanner.scan(_read_documents(spark, sf_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERNS))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th embedding, find ten approximate nearest neighbours by collision counting."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 shards with equal row counts."""
    text = coalesce("text", lit(""))
    return shuffle_into_shards(_read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5x the corpus size, weighted by `SOURCE_WEIGHTS`."""
    docs = _read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    weight = lit(SOURCE_WEIGHTS)[(col("position") - 1) % len(SOURCE_WEIGHTS)]
    with short_lived_results(spark):
        sources = with_position(
            docs.select("source").distinct(), [], [asc_nulls_last("source")], "position"
        )
        return workspace.store(
            MIXER.mix(docs, sources.withColumn("weight", weight)).documents.drop(
                "source"
            )
        )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        _sha256(array_join(lines, "")).alias("runs_sha256"),
        _words_sha256().alias("collapsed_sha256"),
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie with a digest of the conversations that end at it."""
    trie = prefix_trie(turns, conversations)
    non_terminal_nodes = trie.nodes.where("ending IS NULL").withColumn(
        "ends_sha256", _sha256(lit(""))
    )
    return non_terminal_nodes.unionByName(
        trie.nodes.join(ending_digests(trie.endings), "ending")
    ).drop("ending")


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _words_sha256() -> Column:
    """Return the SHA-256 digest of `text` with whitespace trimmed and collapsed to single spaces."""
    return _sha256(
        trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    )
