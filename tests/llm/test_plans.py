"""Check that corpus operators are isolated from the rest of the library and that native ones run in the JVM."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import yieldmap
from tests.llm.samples import make_documents_df
from yieldmap.llm.corpus import SCHEMAS
from yieldmap.llm.licenses import scan_licenses
from yieldmap.llm.mixing import apply_mix
from yieldmap.llm.queries import summarise_chats, build_mix_plan
from yieldmap.llm.sanitising import sanitise


def mixed(documents):
    return apply_mix(documents, build_mix_plan(documents))


def formatted(documents):
    turns = documents.selectExpr("doc_id", "doc_id", "source", "text")
    return summarise_chats(
        turns.toDF(*re.findall(r"(\w+) \w+", SCHEMAS["conversations"]))
    )


@pytest.mark.parametrize("operator", [formatted, mixed, sanitise, scan_licenses])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, operator, monkeypatch
):
    intermediate_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: intermediate_dfs.append(writer._df)
        or write_parquet(writer, path),
    )
    # The email address is synthetic.
    result_df = operator(
        make_documents_df(spark, [f"{word} jo@example.org" for word in "abc"])
    )
    for df in [*intermediate_dfs, result_df]:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            df._jdf.queryExecution().executedPlan().toString(),
        )


def test_other_modules_do_not_import_llm_package():
    package_dir = Path(yieldmap.__file__).parent
    non_llm_paths = [
        path
        for path in package_dir.rglob("*.py")
        if package_dir / "llm" not in path.parents
    ]
    assert non_llm_paths and not [
        path
        for path in non_llm_paths
        if re.search(r"import .*\bllm\b|\.llm\b", path.read_text("utf-8"))
    ]
