"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "One two three four",
    "one  two\tthree\nfour ",
    "İstanbul ISPARTA ırmak Straße ÉCOLE école ΟΔΟΣ",
    "no\xa0break em line\x85next\x1cfile \xa0 　x",
    "nul\x00byte and \x00 \x01 \x00",
    "日本語のテキスト 😀 👨‍👩‍👧 é ́",
    "it's  they'RE   we'll\n\n\n x \n",
    "<|endoftext|> a<|startoftext|>b",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "ab " * 400,
    "x" * 3000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
kept keep_id group_size salt salts length prefix digest document variant chosen dropped row doc data
n_words base_failed failed_rules stratum rule cutoff quality label score predicted licenses host
path pseudonyms listed verdict block words token_ids n_tokens removed_spans spans anchor start
offset pool sequence_id component_id bucket n_shingles count a.b
""".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ten sur ba ré on dis ü pel ax".split()
    lengths = (rng.randint(1, 3) for _ in range(n_words))
    words = ("".join(rng.choices(syllables, k=length)) for length in lengths)
    return " ".join(word + "\n" * (rng.random() < 0.05) for word in words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_docs_df(spark, texts, ids=None, num_partitions=3):
    """Build a DataFrame of `doc_id` and `text`, with sequential ids from 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_by_id(df, *columns):
    """Map each `doc_id` to a tuple of column values, or to a scalar for a single column."""
    records = df.select("doc_id", *columns).toArrow().to_pylist()
    assert len(records) == len({record["doc_id"] for record in records})
    values = {
        record["doc_id"]: tuple(record[name] for name in columns) for record in records
    }
    return (
        values if len(columns) > 1 else {key: value for key, (value,) in values.items()}
    )


def write_corpus(data_dir, texts, quality_labels=()):
    documents = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en",
            "source": None,
            "n_chars": len(text or ""),
        }
        for n, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "quality": quality} for n, quality in enumerate(quality_labels)
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_column_by_id(data_dir, table, column):
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    data = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        conn.register("documents", conn.read_parquet(f"{data_dir}/documents.parquet"))
        return conn.sql(statement).to_arrow_table()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
