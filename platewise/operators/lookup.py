"""Token lookup against a broadcast word list, keeping each row's tokens together and in order."""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

from platewise.functions.batches import TokenBatch, by_slices
from platewise.functions.splitting import Tokenizer, prepare_batch_tokenizer
from platewise.placement import collect_word_list

# Takes a token batch and the lookup entry of each distinct token (null if unmatched); returns one value per row.
Rule = Callable[[TokenBatch, pa.Array], pa.Array]


class WordLookup:
    """A broadcast lookup over one or more tables keyed by `word`. Their other columns form each word's entry.

    A join would have to explode each text and shuffle to regroup it, and Spark map lookups are linear scans.
    Instead, the word list is broadcast and a small Arrow UDF looks up each row's tokens map-side.
    Batch and streaming queries use the same code path.
    """

    def __init__(self, *word_lists: DataFrame, ignore_case: bool = False):
        words = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            word_lists,
        )
        fields = [F.max(name).alias(name) for name in words.columns if name != "word"]
        # The list is collected to the driver anyway, so merge it in one partition to avoid a shuffle.
        merged = words.coalesce(1).groupBy("word").agg(struct(*fields).alias("entry"))
        table = collect_word_list(merged)
        word_to_index = {
            word: index for index, word in enumerate(table["word"].to_numpy())
        }
        self._shared = words.sparkSession.sparkContext.broadcast(
            (word_to_index, table["entry"].combine_chunks())
        )
        self._ignore_case = ignore_case

    def apply(
        self, text: Column, tokenizer: Tokenizer, rule: Rule, return_type: str
    ) -> Column:
        """Tokenize `text`, look up the tokens and return the result of `rule` as a column.

        Lookup columns share one Python worker per task as long as only plain projections separate them. Anything
        else, such as `eval_once` or a filter, requires an additional worker per task.
        """
        broadcast_lookup = self._shared
        ignore_case = self._ignore_case
        inputs, tokenize = prepare_batch_tokenizer(text, tokenizer)

        def look_up_slice(*columns: pa.Array) -> pa.Array:
            (word_to_index, entries), batch = broadcast_lookup.value, tokenize(*columns)
            distinct_tokens = batch.spellings.to_numpy(zero_copy_only=False)
            indices = list(
                map(
                    word_to_index.get,
                    map(str.lower, distinct_tokens) if ignore_case else distinct_tokens,
                )
            )
            return rule(batch, entries.take(pa.array(indices, pa.int32())))

        @arrow_udf(return_type)
        def look_up(*columns: pa.Array) -> pa.Array:
            return by_slices(look_up_slice, *columns)

        return look_up(*inputs)
