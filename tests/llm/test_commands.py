import pyarrow.parquet as pq
import pytest

from spokeslice import cli
from spokeslice.llm import commands
from spokeslice.llm.encoding import resolve_tokenizer_path
from tests.support import make_arrow_table, parse_timestamp, read_parquet_records

TABLES = {
    "docs": (
        "doc_id bigint, text string, lang string, source string",
        [(1, "one", "en", "a"), (2, "zwei", "de", "b")],
    ),
    "weights": ("source string, weight double", [("a", 1.0)]),
    "vectors": ("vec_id bigint, embedding array<float>", [(1, [1.0]), (2, [2.0])]),
    "captures": (
        "url string, fetched_at timestamp_ntz",
        [("a.example", parse_timestamp("2024-01-01"))],
    ),
    "entries": (
        "pattern string, action string, effective_at date, expires_at date, category string",
        [],
    ),
}


@pytest.mark.parametrize(
    ("arguments", "written", "n_rows"),
    [
        ("identify-languages --documents docs --labelled docs", "languages", 2),
        ("filter-urls --captures captures --entries entries", "verdicts", 1),
        ("dedup-lines --documents docs", "unique_lines", 2),
        ("dedup-passages --documents docs --window 5", "unique_passages", 2),
        ("dedup-documents --documents docs --threshold 0.9", "unique_documents", 2),
        (
            f"count-tokens --documents docs --model {resolve_tokenizer_path('piece_bpe_32k.model')}",
            "token_counts",
            2,
        ),
        ("mix --documents docs --weights weights --share 1.5", "mix", 3),
        (
            f"pack --documents docs --end-id 1 --tokenizer {resolve_tokenizer_path('byte_bpe_50k.json')}",
            "sequences",
            1,
        ),
        ("search --vectors vectors --queries vectors --exact", "matches", 2),
    ],
)
def test_command_writes_expected_row_count(
    spark, tmp_path, monkeypatch, arguments, written, n_rows
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for name, table in TABLES.items():
        pq.write_table(make_arrow_table(*table), tmp_path / name)
    argv = [str(tmp_path / arg) if arg in TABLES else arg for arg in arguments.split()]
    cli.main([*argv, f"--output-dir={tmp_path}"], commands)
    assert len(read_parquet_records(tmp_path / written)) == n_rows
