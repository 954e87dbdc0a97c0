"""Pin an incrementally updated table to the word lists it was created with."""

from platewise.corpus import Corpus
from platewise.placement import create_local_df
from platewise.sources.lexicons import DICTIONARY
from platewise.sources.outputs import Output
from platewise.sources.schemas import InvalidInputError


def pin_word_lists(
    corpus: Corpus, output: Output, table: str, *word_lists: str
) -> None:
    """Raise `InvalidInputError` if the word list entries or dish matching mode changed since the table was created.

    This prevents totals from silently mixing scores from different lexicons. Until the table exists, the digests are
    only recorded in `<table>_word_lists`, not validated.
    """
    digest_table = f"{table}_word_lists"
    current_digests = corpus.digests(*word_lists)
    if DICTIONARY in word_lists:
        current_digests["whole_words"] = str(corpus.whole_words)
    if table not in output or digest_table not in output:
        output.publish(
            {
                digest_table: create_local_df(
                    corpus.spark, current_digests.items(), "name string, digest string"
                ).coalesce(1)
            }
        )
        return
    pinned_digests = dict(output.read(digest_table).collect())
    if changed := [
        name
        for name, digest in current_digests.items()
        if pinned_digests.get(name) != digest
    ]:
        raise InvalidInputError(
            f"{table} in {output.folder.path} was begun with other {', '.join(changed)}; "
            "go back to those, or start again in a new output folder"
        )
