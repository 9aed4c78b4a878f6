"""Tests for output publishing, the shared directory and conforming inputs to a schema."""

import posixpath
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from stayscope.errors import ConfigurationError, MissingArtifactError, SchemaError
from stayscope.schema import CUSTOMERS, SUBSCRIBERS
from stayscope.session import (
    CHECKPOINT_DIR_KEY,
    new_workspace,
    run_concurrently,
    get_shared_dir,
)
from stayscope.sources.outputs import (
    list_finished_versions,
    new_version,
    publish,
    read_output,
    write_table,
)
from stayscope.sources.tables import conform_to_schema, read_extract
from tests.builders import format_csv_line, customer, make_dataframe


def test_rerun_publishes_new_version_and_retains_previous(spark, output):
    first_df = publish({"rows": spark.range(3)}, output)["rows"]
    publish({"rows": spark.range(5)}, output)
    assert (first_df.count(), read_output(spark, output, "rows").count()) == (3, 5)
    versions = [
        posixpath.basename(version_dir)
        for version_dir in list_finished_versions(spark, output)
    ]
    assert len(versions) == 2 and all(
        re.fullmatch(r"\d{8}_\d{6}", version) for version in versions
    )


def test_output_of_interrupted_run_is_ignored(spark, output):
    publish({"rows": spark.range(3)}, output)
    with pytest.raises(KeyboardInterrupt), new_version(spark, output) as version_dir:
        write_table(spark.range(9), f"{version_dir}/rows")
        raise KeyboardInterrupt
    assert read_output(spark, output, "rows").count() == 3
    publish({"rows": spark.range(4)}, output)
    assert read_output(spark, output, "rows").count() == 4


def test_new_version_is_latest_despite_clock_skew(spark, output):
    Path(output, "29990101_000000").mkdir(parents=True)
    Path(output, "29990101_000000", "_FINISHED").touch()
    publish({"rows": spark.range(2)}, output)
    assert read_output(spark, output, "rows").count() == 2


def test_missing_output_raises_clear_error(spark, output):
    with pytest.raises(MissingArtifactError, match="no finished output"):
        read_output(spark, output, "rows")


def test_missing_input_raises_clear_error(spark, output):
    with pytest.raises(MissingArtifactError, match="no table at"):
        read_extract(spark, output)


def make_stub_session(master, conf):
    """Return a stub session with no checkpoint directory and a list that records the directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_session_requires_configured_shared_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert new_workspace(session).startswith("hdfs:///shared/") and checkpoint_dirs == [
        "hdfs:///shared"
    ]
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session("yarn", {})[0])


def test_local_session_falls_back_to_temp_dir():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert Path(get_shared_dir(session)).is_dir() and len(checkpoint_dirs) == 1


def test_concurrent_actions_return_results_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_conform_rejects_missing_columns_and_drops_extra_ones(spark):
    df = make_dataframe(spark, [customer()], SUBSCRIBERS)
    with pytest.raises(SchemaError, match="tenure, contract"):
        conform_to_schema(df.drop("contract", "tenure"), SUBSCRIBERS)
    reordered_df = df.selectExpr(
        "1 AS extra", *(f"string({name}) AS {name}" for name in reversed(SUBSCRIBERS))
    )
    assert conform_to_schema(reordered_df, SUBSCRIBERS).collect() == df.collect()


def test_reads_csv_export_with_camel_case_headers_and_index_column(spark, tmp_path):
    camel_names = {name: name.title().replace("_", "") for name in CUSTOMERS}
    camel_names |= {"customer_id": "customerID", "streaming_tv": "StreamingTV"}
    export = tmp_path / "export.csv"
    export.write_text(
        f",{','.join(camel_names.values())}\n0,{format_csv_line(customer(total_charges=' '), CUSTOMERS)}\n"
    )
    expected = make_dataframe(spark, [customer(total_charges=" ")], CUSTOMERS)
    assert (
        conform_to_schema(read_extract(spark, str(export)), CUSTOMERS).collect()
        == expected.collect()
    )
