"""Tests for training data preparation and the fitted state used to preprocess new customers consistently."""

import shutil

import pandas as pd
import pytest

from stayscope.errors import SchemaError
from stayscope.jobs import preparation
from stayscope.jobs.preparation import load_preprocessor, prepare_training_data
from stayscope.models.preprocessing import Preprocessor
from stayscope.models.scaler import Scaler
from stayscope.models.vocabulary import Vocabulary
from stayscope.operators import joins
from stayscope.plans.preparation_sql import ENCODE_TRAINING_TABLE
from stayscope.schema import CUSTOMERS
from tests.builders import customer, make_dataframe, write_parquet


def test_unseen_bundle_falls_back_to_global_average(spark):
    train_rows = [
        customer("a", monthly_charges=20.0),
        customer("b", monthly_charges=60.0, internet_service="No"),
    ]
    preprocessor = Preprocessor.fit(make_dataframe(spark, train_rows, CUSTOMERS))
    unseen_df = make_dataframe(
        spark, [customer(monthly_charges=80.0, internet_service="Satellite")], CUSTOMERS
    )
    assert preprocessor.encoder.transform(unseen_df).first().spend_vs_peer == 2


def test_raw_extract_is_read_at_most_six_times(spark, extract, output, monkeypatch):
    raw_df = spark.read.parquet(extract)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        preparation,
        "read_extract",
        lambda *_: raw_df.mapInArrow(count_rows, raw_df.schema),
    )
    prepare_training_data(spark, extract, output)
    assert 0 < rows_read.value <= 6 * raw_df.count()


def test_extract_missing_required_column_is_rejected(spark, tmp_path, output):
    with pytest.raises(SchemaError, match="churn"):
        prepare_training_data(
            spark,
            write_parquet(tmp_path / "extract.parquet", [customer()], CUSTOMERS),
            output,
        )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.range(1, 5).selectExpr("double(id) AS x")
    assert Scaler.fit(df, ["x"]).deviations["x"] == pytest.approx(1.118034)
    constant_df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS x")
    assert Scaler.fit(constant_df, ["x"]).transform(
        constant_df
    ).distinct().collect() == [(0,)]


@pytest.mark.usefixtures("many_slices")
def test_encodes_with_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(6000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'usual', lpad(id, 4, '0')) AS note",
        "string(id % 2) AS flag",
    )
    encoded_df = Vocabulary.fit(df.where("id < 3000"), ["note", "flag"]).encode(
        df, "unseen"
    )
    known_notes = sorted({row.note for row in df.where("id < 3000").collect()})
    codes = {note: code for code, note in enumerate(known_notes)}
    expected = [
        (row.id, codes.get(row.note, 0), row.id % 2, row.note not in codes)
        for row in df.collect()
    ]
    assert sorted(encoded_df.collect()) == expected
