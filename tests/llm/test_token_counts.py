import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from tarn.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import table
from tests.support import assert_same_rows

# Two adjacent OTHER tokens contain the separator's bytes at an unaligned offset.
SEPARATOR, OTHER = 0x0102, 0x0201


def write(path, lengths, tail=0, token_type="<u2", extra=b""):
    """Write a synthetic token file and return the expected token count rows."""
    tokens, expected = [], []
    for index, length in enumerate(lengths + [tail] * bool(tail)):
        terminated = index < len(lengths)
        expected.append((path.name, index, len(tokens), length, terminated))
        tokens += [OTHER] * length + [SEPARATOR] * terminated
    path.write_bytes(np.array(tokens, token_type).tobytes() + extra)
    return expected


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1 << 22), ("<u2", 8), (">u4", 1)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, token_type, block_tokens
):
    folder = tmp_path / "50% [a]"
    folder.mkdir()
    expected = write(folder / "a.bin", [7, 0, 0, 5, 8, 300, 1], token_type=token_type)
    expected += write(
        folder / "b.bin", [0, 3], tail=40, token_type=token_type, extra=b"\x02"
    )
    expected += write(folder / "c.bin", [], tail=16, token_type=token_type)
    expected += write(
        folder / "d.bin",
        np.random.default_rng(0).integers(0, 20, 50).tolist(),
        token_type=token_type,
    )
    write(folder / "empty.bin", [])
    write(folder / "notes.txt", [1])

    files_df = list_token_files(spark, str(folder), "*.bin")
    counts_df = count_tokens(
        files_df, SEPARATOR, token_type, block_tokens, scan_width=3
    )
    assert_same_rows(
        counts_df.withColumn("uri", substring_index("uri", "/", -1)), expected
    )


def test_handles_listing_edge_cases_and_rejects_invalid_separator(spark, tmp_path):
    write(tmp_path / "long.bin", [5_000_000, 2])
    uri = (tmp_path / "long.bin").as_uri()
    schema = "uri string, bytes long, block int"
    files_df = table(
        spark,
        [
            (uri, 10_000_008, 1),
            (uri, 10_000_008, 2),
            (None, 4, 3),
            ("file:/unknown", None, 4),
        ],
        schema,
    )
    assert_same_rows(
        count_tokens(files_df, SEPARATOR),
        [(uri, 0, 0, 5_000_000, True), (uri, 1, 5_000_001, 2, True)],
    )
    assert count_tokens(table(spark, [], schema), SEPARATOR).collect() == []
    with pytest.raises(ValueError, match="separator"):
        count_tokens(files_df, 70_000)
