"""CLI for the corpus operators: each subcommand reads one table or directory and writes another."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapfolio.errors import InputError
from gapfolio.llm.archive_reader import read_archives
from gapfolio.llm.archive_writer import write_archives
from gapfolio.llm.decontamination import drop_contaminated
from gapfolio.llm.exact_dedup import drop_exact_duplicates
from gapfolio.llm.exact_index import ExactIndex
from gapfolio.llm.pieces import encode_pieces
from gapfolio.llm.pii import redact_pii
from gapfolio.llm.quality import drop_low_quality
from gapfolio.llm.secret_scan import find_secrets
from gapfolio.llm.simhash import drop_near_duplicates
from gapfolio.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    extract_word_occurrences,
)
from gapfolio.llm.substring_dedup import remove_repeated_passages
from gapfolio.llm.substring_index import SubstringIndex
from gapfolio.llm.token_alignment import (
    align_tokens,
    count_links,
    with_alignment_groups,
)
from gapfolio.llm.token_output import write_token_files
from gapfolio.llm.toxicity import fit_toxicity, score_toxicity
from gapfolio.session import build_session
from gapfolio.sources.files import require_input, write_dataset

OPTIONS = {
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--labels": {
        "required": True,
        "help": "Parquet table of doc_id and toxic (0 or 1)",
    },
    "--index": {
        "help": "folder of a stored index of earlier deliveries, which this one joins"
    },
    "--tokenizer": {"help": "tokenizer file; by default one in $TOKENIZER_DIR"},
    "--piece-model": {
        "help": "SentencePiece model to align with; by default one in $TOKENIZER_DIR"
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the ID that ends each document",
    },
}
COMMANDS = {
    "quality": ("Drop documents that are too short or repeat themselves.", ()),
    "exact-dedup": (
        "Keep one of each group of identical texts; with an index, list the groups.",
        ("--index",),
    ),
    "forget-texts": (
        "Delete the input's texts from the index of exact-dedup in the output folder.",
        (),
    ),
    "near-dedup": ("Keep one document of each group of near duplicates.", ()),
    "substring-dedup": (
        "Remove the passages that an earlier document has.",
        ("--index",),
    ),
    "decontaminate": ("Drop documents that hold benchmark passages.", ("--benchmark",)),
    "mask-pii": ("Replace personal data by tags.", ()),
    "secrets": ("Add the spans of passwords, tokens and keys.", ()),
    "toxicity": (
        "Fit a model to the labelled documents and score all of them.",
        ("--labels",),
    ),
    "spelling-variants": ("List the corpus's words with their usual forms.", ()),
    "align-tokens": (
        "Add the groups in which two tokenizers' tokens line up.",
        ("--tokenizer", "--piece-model"),
    ),
    "token-links": (
        "Count how often each pair of their tokens ends together.",
        ("--tokenizer", "--piece-model"),
    ),
    "pieces": ("Add SentencePiece IDs.", ("--tokenizer",)),
    "token-files": (
        "Write the token IDs of all documents as one ordered stream.",
        ("--end-id", "--tokenizer"),
    ),
    "archive": ("Write pages as ZIP-packaged web archives.", ()),
    "read-archives": ("Read the records of ZIP-packaged web archives.", ()),
}


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a subcommand and return the number of rows or files written, or texts deleted."""

    def read_table(path: str = args.input) -> DataFrame:
        require_input(spark, path)
        return spark.read.parquet(path)

    def align_input() -> DataFrame:
        return align_tokens(read_table(), args.tokenizer, args.piece_model)

    writers = {
        "token-files": lambda: write_token_files(
            read_table(), args.output, args.end_id, args.tokenizer
        ),
        "archive": lambda: write_archives(read_table(), args.output),
    }
    transformations = {
        "quality": lambda: drop_low_quality(read_table()),
        "exact-dedup": lambda: (
            ExactIndex(spark, args.index).add(read_table())
            if args.index
            else drop_exact_duplicates(read_table())
        ),
        "near-dedup": lambda: drop_near_duplicates(read_table()),
        "substring-dedup": lambda: (
            SubstringIndex(spark, args.index).add(read_table())
            if args.index
            else remove_repeated_passages(read_table())
        ),
        "decontaminate": lambda: drop_contaminated(
            read_table(), read_table(args.benchmark)
        ),
        "mask-pii": lambda: redact_pii(read_table()),
        "secrets": lambda: find_secrets(read_table()),
        "toxicity": lambda: score_toxicity(
            read_table(), fit_toxicity(read_table(), read_table(args.labels))
        ),
        "spelling-variants": lambda: group_spelling_variants(
            count_words(extract_word_occurrences(read_table()))
        ),
        "align-tokens": lambda: with_alignment_groups(
            align_input(), args.tokenizer, args.piece_model
        ).drop("alignment"),
        "token-links": lambda: count_links(align_input()),
        "pieces": lambda: encode_pieces(read_table(), args.tokenizer),
        "read-archives": lambda: read_archives(spark, args.input),
    }
    if args.command == "forget-texts":
        return ExactIndex(spark, args.output).remove(read_table())
    if args.command in writers:
        return writers[args.command]().count()
    return write_dataset(transformations[args.command](), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print how many rows or files it wrote."""
    parser = argparse.ArgumentParser(
        prog="python -m gapfolio.llm",
        description="Prepare text corpora on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (description, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "input", help="Parquet table of documents or pages, or a folder of archives"
        )
        subparser.add_argument("output", help="folder to write")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        print(_run(build_session(f"gapfolio {args.command}"), args))
    except InputError as error:
        raise SystemExit(f"gapfolio: {error}") from error


if __name__ == "__main__":
    main()
