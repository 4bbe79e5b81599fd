"""The command line: `python -m hantally <command> ...`. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hantally import plans, streaming
from hantally.functions.layouts import format_line
from hantally.jobs import intake, staged, word_count
from hantally.operators.dictionary import DICTIONARY_NAMES, Dictionary
from hantally.operators.ranking import check_not_negative
from hantally.session import get_session
from hantally.sources.tables import SCHEMAS, ensure_parallelism
from hantally.sources.text import (
    DEFAULT_PRESET,
    read_all_files,
    read_files,
    read_lines,
    read_word_list,
    resolve_input,
)

log = logging.getLogger("hantally")

_LINE_JOBS = {
    "counts": streaming.WordCounts,
    "daily": streaming.DailyCounts,
    "first-seen": streaming.FirstSeenWords,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        check_not_negative(
            **{
                name: value
                for name, value in vars(options).items()
                if name in ("length", "limit")
            }
        )
        options.run(
            SparkSession.getActiveSession() or get_session(options.master), options
        )
    except Exception as error:
        log.error("%s failed: %s", options.command, error, exc_info=options.verbose)
        return 1
    return 0


def rank(spark: SparkSession, options: Namespace) -> None:
    """Count the words of text files and save the whole ranking."""
    lines = read_lines(spark, _resolve_input_path(options))
    word_count.save_ranking(
        lines,
        options.output,
        _dictionary(spark, options),
        options.length,
        options.ascending,
    )


def top(spark: SparkSession, options: Namespace) -> None:
    """Save the whole ranking, and print its first words and the vocabulary size."""
    lines = read_lines(spark, _resolve_input_path(options))
    dictionary = _dictionary(spark, options)
    words = word_count.top_words(
        lines,
        options.output,
        dictionary,
        options.length,
        options.limit,
        options.ascending,
    )
    _print_ranking(words, options.limit, options.output)
    first = words.first()
    log.info("vocabulary size: %d", first.vocabulary_size if first else 0)


def staged_rank(spark: SparkSession, options: Namespace) -> None:
    """Store the counts as a SequenceFile, then rank them into one file; resumes between the stages."""
    staged.count_and_rank(
        spark,
        _resolve_input_path(options),
        options.counts,
        options.ranked,
        _dictionary(spark, options),
    )


def staged_top(spark: SparkSession, options: Namespace) -> None:
    """Run both stages afresh, replacing earlier output, and print the top words."""
    folders = (_resolve_input_path(options), options.counts, options.ranked)
    dictionary = _dictionary(spark, options)
    words = staged.recount_top_words(
        spark, *folders, dictionary, options.length, options.limit
    )
    _print_ranking(words, options.limit, options.ranked)


def count_table(spark: SparkSession, options: Namespace) -> None:
    """Count the words of a table's text column into a new Parquet table."""
    table = (
        spark.table(options.table)
        if options.table
        else spark.read.parquet(options.parquet)
    )
    word_count.count_column(
        ensure_parallelism(table),
        options.column,
        options.output,
        _dictionary(spark, options),
        options.by,
    )


def load_lines(spark: SparkSession, options: Namespace) -> None:
    """Load text files into a Parquet table of numbered lines."""
    intake.load_lines(spark, _resolve_input_path(options), options.output)


def audit_files(spark: SparkSession, options: Namespace) -> None:
    """Check the encoding and line endings of files, and list those unfit to count."""
    intake.check_files(
        read_all_files(spark, _resolve_input_path(options)), options.output
    )


def count_mixed(spark: SparkSession, options: Namespace) -> None:
    """Count the words of a mix of UTF-8 and GB18030 files into a new Parquet table."""
    files = read_files(spark, _resolve_input_path(options))
    dictionary = _dictionary(spark, options)
    intake.count_mixed_encodings(files, options.output, dictionary).write.parquet(
        f"{options.output}/counts"
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Keep the top words of a folder current as text files land in it."""
    job = streaming.FolderTopWords(
        spark, options.state, _dictionary(spark, options), options.limit
    )
    _run_stream(
        job,
        streaming.stream_text_files(spark, options.folder, options.max_batch_bytes),
        options,
    )
    _print_ranking(job.read(), options.limit, options.state)


def follow_lines(spark: SparkSession, options: Namespace) -> None:
    """Keep the word counts, daily counts or first sightings of a feed of lines current."""
    _follow(
        _LINE_JOBS[options.keep](spark, options.state, _dictionary(spark, options)),
        "corpus_lines",
        options,
    )


def follow_episodes(spark: SparkSession, options: Namespace) -> None:
    """Track the stretches of time in which watched words stay in a feed of lines."""
    watched = read_word_list(spark, options.watch_words)
    job = streaming.WatchEpisodes(
        spark, options.state, _dictionary(spark, options), watched
    )
    _follow(job, "corpus_lines", options)


def follow_edits(spark: SparkSession, options: Namespace) -> None:
    """Count a feed of lines while a log of edits changes the word lists."""
    word_lists = _read_word_lists(spark, options)
    if not word_lists:
        raise ValueError("give at least one word list for the edits to start from")
    read_edits = partial(
        spark.read.schema(SCHEMAS["dictionary_edits"]).parquet, options.edits
    )
    _follow(
        streaming.LiveDictionaryCounts(spark, options.state, word_lists, read_edits),
        "corpus_lines",
        options,
    )


def follow_partials(spark: SparkSession, options: Namespace) -> None:
    """Fold a feed of partial counts into stored totals."""
    _follow(
        streaming.PartialCountTotals(spark, options.state), "partial_counts", options
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made reports over a data folder."""
    run = getattr(plans, options.name)
    if options.output:
        if "output" not in inspect.signature(run).parameters:
            raise ValueError(
                f"{options.name} writes no files of its own; use --save for its result"
            )
        run = partial(run, output=options.output)
    result = run(spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    """One command for each function above, with its docstring as the help text."""
    text = ArgumentParser(add_help=False)
    text.add_argument("--input", help="a UTF-8 text file, a folder of them or a glob")
    text.add_argument(
        "--preset",
        default=DEFAULT_PRESET,
        help="without --input, read <base>/<preset>.txt",
    )
    text.add_argument("--base", help="the folder that holds the presets")

    lists = ArgumentParser(add_help=False)
    for name in DICTIONARY_NAMES:
        lists.add_argument(
            f"--{name.replace('_', '-')}",
            help="a .parquet table of words, or text with one per line",
        )

    output, length, limit, order, stages = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    length.add_argument(
        "--length",
        type=int,
        default=0,
        help="keep only words of this many characters; 0 for all",
    )
    limit.add_argument(
        "--limit",
        type=int,
        default=50,
        help="how many words to print; 0 saves all and prints none",
    )
    order.add_argument("--ascending", action="store_true", help="rarest words first")
    stages.add_argument(
        "--counts", required=True, help="the folder for the stored counts"
    )
    stages.add_argument(
        "--ranked", required=True, help="the folder for the ranked file"
    )

    feed = ArgumentParser(add_help=False)
    feed.add_argument(
        "--folder", required=True, help="the folder that new files land in"
    )
    feed.add_argument(
        "--state", required=True, help="the folder for the stream's progress and tables"
    )
    feed.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up and stop",
    )
    feed.add_argument(
        "--max-batch-bytes", type=int, help="the most to read in one batch"
    )

    parser = ArgumentParser(
        prog="hantally",
        description="Word frequencies of Chinese and mixed-script text.",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="show the traceback of a failure"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    add(rank, text, lists, output, length, order)
    add(top, text, lists, output, length, limit, order)
    add(staged_rank, text, lists, stages)
    add(staged_top, text, lists, stages, length, limit)
    add(load_lines, text, output)
    add(audit_files, text, output)
    add(count_mixed, text, lists, output)

    command = add(count_table, lists, output)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="the name of a catalog table")
    source.add_argument("--parquet", help="the path of a Parquet table")
    command.add_argument("--column", default="text", help="the text column")
    command.add_argument(
        "--by", nargs="*", default=[], help="columns to count separately by"
    )

    add(watch, feed, lists, limit)
    add(follow_lines, feed, lists).add_argument(
        "--keep", choices=_LINE_JOBS, default="counts", help="what to store"
    )
    add(follow_episodes, feed, lists).add_argument(
        "--watch-words", required=True, help="the list of words to track"
    )
    add(follow_edits, feed, lists).add_argument(
        "--edits", required=True, help="the Parquet table of edits"
    )
    add(follow_partials, feed)

    command = add(report)
    command.add_argument(
        "name", choices=plans.__all__, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    command.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its start",
    )
    command.add_argument(
        "--output",
        help="where a report that writes files or keeps a stored table does so",
    )
    return parser


def _resolve_input_path(options: Namespace) -> str:
    return resolve_input(options.input, options.preset, options.base)


def _read_word_lists(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    paths = {name: getattr(options, name) for name in DICTIONARY_NAMES}
    return {name: read_word_list(spark, path) for name, path in paths.items() if path}


def _dictionary(spark: SparkSession, options: Namespace) -> Dictionary:
    return Dictionary.of(**_read_word_lists(spark, options))


def _follow(job: streaming.StreamJob, table: str, options: Namespace) -> None:
    _run_stream(
        job,
        streaming.stream_table(
            job.spark, options.folder, table, options.max_batch_bytes
        ),
        options,
    )


def _run_stream(
    job: streaming.StreamJob, stream: DataFrame, options: Namespace
) -> None:
    if options.every:
        with job.running(stream, processingTime=options.every) as query:
            query.awaitTermination()
    else:
        job.catch_up(stream)


def _print_ranking(words: DataFrame, limit: int, folder: str) -> None:
    """Print a top list. A whole vocabulary is too much for one process, and stays where it was saved."""
    if limit == 0:
        log.info("the whole ranking is in %s", folder)
        return
    for (line,) in (
        words.orderBy("rank_no").select(format_line("colon")).toLocalIterator()
    ):
        print(line)
