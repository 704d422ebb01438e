"""Test the secret scanner on held-out findings. All credentials here are synthetic."""

import re
import string
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from reelrank.llm.forest import train_forest
from reelrank.llm.secret_scan import (
    find_common_words,
    scan_secrets,
    find_secret_candidates,
    train_secret_model,
)
from tests.llm.support import random_text, with_clashing_columns
from tests.support import table, collect_tuples

FINDINGS_SCHEMA = (
    "path STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN"
)
FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
WORDS = "read write user name table index cache value default manager factory request".split()


def random_finding(rng: Random) -> tuple:
    """Generate a labelled finding. Negatives differ from secrets in one of value, context or path."""
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    token = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
    identifier = "".join(map(str.title, rng.sample(WORDS, 5))) + "2"
    secret_prefix = rng.choice(['token = "', "password=", "api_key: "])
    path, prefix, value, label = rng.choice(
        [
            *[("src/app.py", secret_prefix, token, True)] * 2,
            ("src/app.py", secret_prefix, identifier, False),
            ("src/app.py", "checksum=", token, False),
            ("tests/data.py", secret_prefix, token, False),
        ]
    )
    return (
        path,
        f"{random_text(rng, 2)} {prefix}",
        value,
        f" {random_text(rng, 2)}",
        label,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    findings = [random_finding(rng) for _ in range(600)]
    edge_cases = [
        (None, None, "", None, False),
        ("a", "b", None, "c", True),
        ("a", "b", "c", "d", None),
    ]
    return train_secret_model(
        table(spark, FINDINGS_SCHEMA, findings + edge_cases), [*WORDS, "it's", "x"]
    )


def test_detects_held_out_secrets_and_filters_false_positives_without_udfs(
    spark, model, capsys
):
    rng = Random(1)
    findings = [random_finding(rng) for _ in range(400)]
    files = table(
        spark,
        FILES_SCHEMA,
        [(i, row[0], "".join(row[1:4])) for i, row in enumerate(findings)],
    )
    expected = {
        (i, len(row[1]), len(row[2])) for i, row in enumerate(findings) if row[4]
    }
    result = scan_secrets(files, model)
    actual = set(collect_tuples(result, "doc_id", "start", "length"))
    assert find_secret_candidates(files).count() == len(findings)
    assert len(actual & expected) >= 0.98 * len(actual | expected)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)


def test_sql_trees_match_mllib_predictions(spark):
    df = spark.range(500, numPartitions=1).selectExpr(
        "sin(id) * 1e-5 AS a", "id % 7 AS b"
    )
    df = df.selectExpr("*", "(a > 0) != (b > 2 AND b < 6) AS y")
    training_df = df.withColumns(
        {"features": array_to_vector(array("a", "b")), "label": expr("double(y)")}
    )
    [tree] = (
        RandomForestClassifier(numTrees=1, minInstancesPerNode=2, seed=0)
        .fit(training_df)
        .trees
    )
    vote_share = train_forest(df, ["a", "b"], "y", trees=1, depth=5).vote_share()
    assert set(
        collect_tuples(
            tree.transform(training_df).withColumn("vote", vote_share),
            "vote",
            "prediction",
        )
    ) == {
        (0, 0),
        (1, 1),
    }


def test_find_common_words_returns_most_frequent(spark):
    files = table(
        spark,
        FILES_SCHEMA,
        [(1, "", " two one two a a a three three three "), (2, "", None)],
    )
    assert find_common_words(files, 2) == ["three", "two"]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    line = 'token = "9f3a61c0b7d24e58a1c6f0937be2d4a8"\n'
    filler = "é😀 word " * 30_000
    rows = [(1, "a.py", None), (2, "a.py", ""), (3, None, line), (3, None, line)]
    rows += [(None, "a.py", line)]
    rows += [
        (4, "a.py", line + filler + line),
        (5, "a.py", "checksum=" + "0a1b" * 20_000),
    ]
    files = with_clashing_columns(table(spark, FILES_SCHEMA, rows))
    actual = collect_tuples(
        scan_secrets(files, model), "doc_id", "start", "length", "masked"
    )
    locations = [(3, 9), (None, 9), (4, 9), (4, len(line + filler) + 9)]
    assert len(actual) == 4 and set(actual) == {
        (*location, 32, "9f3a…") for location in locations
    }
    assert scan_secrets(files.limit(0), model).collect() == []
    untrained_model = train_secret_model(table(spark, FINDINGS_SCHEMA, []), [])
    assert scan_secrets(files, untrained_model).count() == 5
