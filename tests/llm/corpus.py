"""Synthetic corpus generators and assertions shared by the operator tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df, load_table

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ra re ri ro".split()


def generate_words(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(n_words, seed, vocabulary=tuple(generate_words(400))):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: F.lit(f"own {name}") for name in (*names, "odd.name")})


def load_input_rows(data_dir, table_name, *columns):
    table = load_table(data_dir, table_name)
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
