"""Jobs that publish lookup tables and exports of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelex.sources.store import Table, TableStore
from farelex.text.frequency import tag_tokens
from farelex.text.lexicon import Lemmatizer, WordLists, build_lemma_forms
from farelex.text.works import join_pages, posting_pages

LEMMA_FORMS = Table("lemma_forms")
TAGGED_TOKENS = Table("tagged_tokens")
WORD_INDEX = Table("word_index", sort_by=("word", "work_id", "page"))


def publish_lemma_forms(word_lists: WordLists, store: TableStore) -> DataFrame:
    """Overwrite the form-to-lemma lookup table, from which a ``Lemmatizer`` can be built."""
    return store.publish(LEMMA_FORMS, build_lemma_forms(word_lists))


def publish_tagged_tokens(
    lines: DataFrame, lemmatizer: Lemmatizer, store: TableStore
) -> DataFrame:
    """Overwrite the table of lemmatized, tagged corpus tokens and return its rows."""
    return store.publish(TAGGED_TOKENS, tag_tokens(lines, lemmatizer))


def publish_word_index(
    lines: DataFrame, lemmatizer: Lemmatizer, store: TableStore
) -> DataFrame:
    """Overwrite the inverted index of lines per word and work, and return its entries.

    Posting lists are stored in pages of bounded size, so even a very frequent word in a long work
    cannot produce an oversized row in the table.
    """
    return join_pages(store.publish(WORD_INDEX, posting_pages(lines, lemmatizer)))


def look_up_word(store: TableStore, word: str) -> DataFrame:
    """Return the index entries for a lemma. The files are sorted, so the scan skips nearly all."""
    return join_pages(store.read(WORD_INDEX).filter(col("word") == word))
