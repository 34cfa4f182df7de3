"""End-to-end tests for every CLI subcommand."""

import pytest

from gapfolio.llm.__main__ import main
from tests.llm.brute_force import token_groups
from tests.llm.corpus import ITEMS, PAGES, generate_text, write_data_folder

EXPECTED_OUTPUT_COUNTS = {
    "quality": 2,
    "exact-dedup": 2,
    "exact-dedup --index {data}/index": 3,
    "forget-texts": 0,
    "near-dedup": 2,
    "substring-dedup": 3,
    "substring-dedup --index {data}/index": 3,
    "decontaminate --benchmark {data}/benchmark.parquet": 2,
    "mask-pii": 3,
    "secrets": 3,
    "toxicity --labels {data}/labels.parquet": 3,
    "spelling-variants": len(
        {word for word in generate_text(1).split() if len(word) >= 7}
    ),
    "align-tokens": 3,
    "token-links": len(
        {
            (a[-1], b[-1])
            for text in (generate_text(1), ITEMS[0][1])
            for *_, a, b in token_groups(text)
        }
    ),
    "pieces": 3,
    "token-files --end-id 50256": 1,
}


@pytest.fixture
def data(spark, tmp_path):
    return write_data_folder(
        tmp_path,
        [(1, generate_text(1)), (2, generate_text(1)), (3, ITEMS[0][1])],
        pages=PAGES[:4],
    )


@pytest.mark.parametrize("command", EXPECTED_OUTPUT_COUNTS)
def test_document_commands_print_expected_count(data, capsys, command):
    main(f"{command} {{data}}/documents.parquet {{data}}/out".format(data=data).split())
    assert int(capsys.readouterr().out) == EXPECTED_OUTPUT_COUNTS[command]


def test_archive_round_trip_and_missing_input_error(data, capsys):
    main(["archive", f"{data}/pages.parquet", f"{data}/archives"])
    main(["read-archives", f"{data}/archives", f"{data}/records"])
    assert capsys.readouterr().out.split() == ["1", "4"]
    with pytest.raises(SystemExit, match="no file or folder"):
        main(["quality", f"{data}/absent", f"{data}/out"])
