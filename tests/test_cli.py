"""Tests for the command-line interface."""

import inspect
import re
from pathlib import Path

import pytest

from blogsieve import cli
from blogsieve.jobs import JOBS
from blogsieve.plans import sites, spam
from tests.support import collect_dicts, assert_same_rows, read_json_lines

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


@pytest.mark.parametrize("name", JOBS)
def test_default_options_match_job_signature(name):
    options = vars(cli.build_parser().parse_args([name]))
    job_options = {
        key: options[key] for key in options.keys() - {"job", "data", "input", "output"}
    }
    inspect.signature(JOBS[name]).bind("spark", "inputs", **job_options)


def test_readme_lists_every_job():
    assert set(re.findall(r"^\| `(\w+)` \|", README, re.MULTILINE)) >= JOBS.keys()


def test_readme_example_runs(spark, awkward_tables):
    namespace = {"spark": spark, "folder": awkward_tables}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert (
        namespace["flagged"].count() and namespace["related"].filter("rank = 3").count()
    )


def test_passes_options_and_per_table_inputs_to_job(spark, awkward_tables, tmp_path):
    arguments = ["spam_score_comments", "--output", str(tmp_path), "--quantile", "0.5"]
    arguments += ["--blacklist", "post", "w1", "--author-blacklist", "Ann"]
    for table in ("blog_comments", "known_spam"):
        arguments += ["--input", f"{table}={awkward_tables}/{table}.parquet"]

    cli.main(arguments)

    expected_df = spam.spam_score_comments(
        spark,
        awkward_tables,
        blacklist=["post", "w1"],
        author_blacklist=["Ann"],
        quantile=0.5,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "spam_score_comments")),
        collect_dicts(expected_df),
    )
    with pytest.raises(FileExistsError):
        cli.main(arguments)


def test_passes_output_folder_to_job_that_writes_files(spark, awkward_tables, tmp_path):
    path_arguments = ["--data", awkward_tables, "--output", str(tmp_path)]
    cli.main(
        ["next_blog_title_crawl", *path_arguments, "--blog-ids", "900000", "900001"]
    )
    expected_df = sites.next_blog_title_crawl(
        spark, awkward_tables, blog_ids=(900_000, 900_001)
    )
    assert expected_df.filter("hop = 0").first().url == "http://b.example/"
    assert_same_rows(expected_df, read_json_lines(tmp_path / "titles"))


def test_prints_rows_without_output_folder(spark, awkward_tables, capsys):
    cli.main(["learn_blacklist", "--data", awkward_tables, "--size", "5"])
    assert "money" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [[], ["--input", "no_such_table=x"]])
def test_invalid_inputs_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit):
        cli.main(["learn_blacklist", *arguments])
