"""Loading of a data directory's tables as operator inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hantally.operators.counts import word_frequencies
from hantally.operators.dictionary import DICTIONARY_NAMES, Dictionary
from hantally.operators.files import file_lines
from hantally.operators.lines import with_publication_date
from hantally.sources.tables import read_table, ensure_parallelism


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def lines(self) -> DataFrame:
        return ensure_parallelism(self.table("corpus_lines"))

    def file_lines(self) -> DataFrame:
        return ensure_parallelism(file_lines(self.table("text_files")))

    def word_lists(self, *names: str) -> dict[str, DataFrame]:
        """Load the named word lists, or all three by default."""
        return {name: self.table(name) for name in names or DICTIONARY_NAMES}

    def dictionary(self, *names: str) -> Dictionary:
        return Dictionary.of(**self.word_lists(*names))

    def counts(self, *by: str) -> DataFrame:
        """Compute word frequencies over all corpus lines, grouped by the `by` columns."""
        return word_frequencies(self.lines(), self.dictionary(), by)

    def daily_counts(self) -> DataFrame:
        return word_frequencies(
            with_publication_date(self.lines()), self.dictionary(), by=["pub_day"]
        )
