"""Run one text operator over a folder of corpus tables, and write its whole result to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import read
from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.simhash import fingerprints, with_neighbours
from shelfcast.llm.substring_dedup import remove_repeated_strings
from shelfcast.llm.threads import build_conversations
from shelfcast.llm.token_store import write_tokens
from shelfcast.llm.toxicity import train_toxicity
from shelfcast.session import get_session
from shelfcast.sources import files
from shelfcast.sources.staging import scratch_scope, stage

# Options that have no safe default.
REQUIRED_OPTIONS = {"key_file", "end_id"}


def _score_toxicity(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    return train_toxicity(docs, labels, **options).score(docs)


def _pseudonymise(docs: DataFrame, key_file: Path) -> DataFrame:
    return pseudonymise(docs, key_file.read_bytes())


def _restore(docs: DataFrame, key_file: Path) -> DataFrame:
    return pseudonymise(docs, key_file.read_bytes(), restore=True)


def _fingerprint(docs: DataFrame, **options: int) -> DataFrame:
    neighbour_stats = with_neighbours(
        stage(fingerprints(docs), "fingerprints"), **options
    )
    return neighbour_stats.select("doc_id", "fingerprint", "n_near", "first_near_id")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        operator: Callable[..., DataFrame],
        help_text: str,
        tables: Sequence[str] = ("documents",),
        **options: type,
    ) -> None:
        """Register a subcommand. Omitted options fall back to the operator's defaults."""
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "data_dir",
            help="folder with " + " and ".join(f"{table}.parquet" for table in tables),
        )
        subparser.add_argument("destination", help="folder to create")
        for option, arg_type in options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=arg_type,
                required=option in REQUIRED_OPTIONS,
            )
        subparser.set_defaults(operator=operator, tables=tables, options=list(options))

    add_command(
        "toxicity",
        _score_toxicity,
        "score every text",
        ("documents", "labels"),
        max_examples=int,
        window_words=int,
    )
    add_command(
        "pseudonymise",
        _pseudonymise,
        "replace personal values under a secret key",
        key_file=Path,
    )
    add_command(
        "restore", _restore, "turn pseudonyms back into their values", key_file=Path
    )
    add_command(
        "dedup-lines",
        drop_common_lines,
        "drop the lines that many documents share",
        min_chars=int,
        min_docs=int,
    )
    add_command(
        "dedup-strings",
        remove_repeated_strings,
        "cut the strings of earlier documents",
        match_bytes=int,
    )
    add_command(
        "near-copies",
        similarity_classes,
        "find classes of near copies",
        ngram=int,
        threshold=float,
        recall=float,
    )
    add_command(
        "fingerprint",
        _fingerprint,
        "fingerprint every text and count its neighbours",
        radius=int,
        blocks=int,
    )
    tables = ("documents", "benchmark")
    add_command(
        "find-benchmark",
        find_benchmark_items,
        "list leaked benchmark items",
        tables,
        window=int,
        min_words=int,
    )
    add_command(
        "conversations",
        build_conversations,
        "order replies, strip quotes",
        ("conversations",),
        max_messages=int,
    )
    pack_options = {"max_length": int, "n_buckets": int, "token_budget": int}
    add_command(
        "pack",
        pack_documents,
        "assign texts to batches of similar length",
        tokenizer_file=str,
        **pack_options,
    )
    add_command(
        "tokenize", write_tokens, "write a token store", end_id=int, tokenizer_file=str
    )
    return parser


def _run_operator(spark: SparkSession, args: Namespace) -> None:
    if files.exists(spark, args.destination):
        raise FileExistsError(f"{args.destination} already exists")
    tables = [read(spark, args.data_dir, table) for table in args.tables]
    options = {
        name: value
        for name in args.options
        if (value := getattr(args, name)) is not None
    }
    with scratch_scope(spark):
        if args.operator is write_tokens:
            write_tokens(*tables, args.destination, **options)
        else:
            args.operator(*tables, **options).write.parquet(args.destination)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    _run_operator(get_session(), args)
