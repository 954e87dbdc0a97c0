"""Learn a valence lexicon from the reviews and compare it with the supplied lexicon."""

import logging

from pyspark.sql.functions import lit, try_divide

from platewise.corpus import Corpus, self_cleaning
from platewise.operators import metrics
from platewise.operators.labelling import FOLDS
from platewise.operators.lexicon_learning import MIN_REVIEWS, PENALTY, learn_valences
from platewise.operators.valence import ValenceModel
from platewise.placement import materialize
from platewise.sources.outputs import Output
from platewise.sources.word_checks import validate_word_list

log = logging.getLogger(__name__)

LEXICON = "valence_lexicon"
WORDS = "learned_words"
CONFUSIONS = "lexicon_confusions"


@self_cleaning
def learn_lexicon(
    corpus: Corpus,
    output_dir: str,
    min_reviews: int = MIN_REVIEWS,
    penalty: float = PENALTY,
) -> Output:
    """Publish a `valence_lexicon` learned from star ratings, as a drop-in replacement for the supplied one.

    The last fold is held out from training and scored with both the supplied lexicon and the written copy of the
    learned one. `lexicon_confusions` contains the confusion matrices. `learned_words` lists each word's learned and
    supplied valence, along with the accuracy of both lexicons.
    """
    corpus.prepare("texts", "fold", "valence")
    rule_words = corpus.table("rule_words")
    output = Output(corpus.spark, output_dir)
    training = corpus.texts.where(corpus.fold < FOLDS)
    held_out = corpus.texts.where(corpus.fold == FOLDS)
    learned = learn_valences(
        training, corpus.table("stop_words"), rule_words, min_reviews, penalty
    )
    with output.update() as update:
        written = validate_word_list(
            update.replace(
                LEXICON, learned.where("valence != 0").select("word", "valence")
            ),
            LEXICON,
        )
        models = {"learned": ValenceModel(written, rule_words), "given": corpus.valence}
        for name, model in models.items():
            held_out = model.score(held_out).withColumnRenamed(
                "valence_label", f"{name}_label"
            )
        confusion_counts = materialize(metrics.tally(held_out, list(models)))
        update.replace(CONFUSIONS, metrics.confusion_matrix(confusion_counts))
        accuracies = dict(
            metrics.summarize(confusion_counts)
            .select("model", try_divide("correct", "n"))
            .collect()
        )
        supplied = corpus.table(LEXICON).withColumnRenamed("valence", "given_valence")
        accuracy_columns = {
            f"{name}_accuracy": lit(accuracies[name]).cast("double") for name in models
        }
        update.replace(
            WORDS, learned.join(supplied, "word", "left").withColumns(accuracy_columns)
        )
    log.info("accuracy of each lexicon on the held-out reviews: %s", accuracies)
    return output
