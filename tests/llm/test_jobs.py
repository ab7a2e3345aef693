"""Test that exact jobs match their reference SQL and all jobs run without the package installed."""

import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pytest

import tillworks
from tests.helpers import assert_same_rows, run_reference_sql
from tillworks.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_documents, jobs.near_duplicate_embeddings]
)
def test_matches_reference_sql_on_sample_data(spark, samples, job):
    result = job(spark, str(samples / "sf0.01"))
    expected = run_reference_sql(samples / "sf0.01", job.__name__)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected)


def test_jobs_run_without_package_installed_on_executors(
    samples, tokenizer_folder, tmp_path, monkeypatch
):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    settings = ["spark.master=local[2]", "spark.sql.shuffle.partitions=2"]
    settings.append(f"spark.checkpoint.dir={tmp_path}")
    arguments = [
        str(samples / "sf0.001"),
        *(f"--conf={setting}" for setting in settings),
    ]
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(tillworks.__file__).parents[1])!r})
        from tillworks.cli import jobs_of, main
        from tillworks.llm import jobs
        for name in jobs_of(jobs):
            main([name, *{arguments!r}], jobs_of(jobs))
    """
    subprocess.run(
        [sys.executable, "-c", dedent(script)], cwd=tmp_path, check=True, timeout=600
    )
