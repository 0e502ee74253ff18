"""Fixtures for the sample corpus with injected nulls, edge-case texts and duplicate turns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

# Synthetic test data: none of these addresses, numbers or credentials is real.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n\x0b\x0c",
    "\n\nsame\n \nsame\nsame \n \n \n",
    "a b c a b c a b",
    "😀😀 a@b.co@c.de 1.2.3.4.5.6.7.8 256.1.1.1 +44 (0)20 7946-0000 4111 1111-1111 1111",
    "😀 PassWord = 'abcdefgh' token=secret: abcdefghi AKIAABCDEFGHIJKL " + "0a" * 16,
    "It's İstanbul's ΟΔΟΣ, é ́x 12.5<|endoftext|>x y.,",
    "x" * 30_000,
]

NULLABLE_COLUMNS = {
    "documents": ["text", "lang", "source", "n_chars"],
    "labels": ["quality", "toxic"],
    "conversations": ["turn", "role", "text"],
}


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(7)
    for name, nullable_columns in NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        for column in nullable_columns:
            with_nulls = pc.if_else(
                rng.random(table.num_rows) < 0.02, None, table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, with_nulls
            )
        if name == "documents":
            edge_cases = [
                {"doc_id": 10**6 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        if name == "conversations":
            table = pa.concat_tables([table, table.slice(0, 20)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")
