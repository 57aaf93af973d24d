from dataclasses import replace

import pytest

from reelsync.cli import jobs, main
from reelsync.plans.documents_sql import FIRST_LOAD_DOCUMENTS, LINK_AUDIT
from tests.support.compare import assert_matches_sql
from tests.support.data import at


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed.keys()
        == jobs().keys()
        > {"bootstrap_load", "stream_upsert", "suggest_genres"}
    )


def test_run_writes_job_output(spark, small, work_dir):
    main(["run", "link_audit", "--data", small.path, "--output", work_dir])
    assert_matches_sql(spark.read.parquet(work_dir), small, LINK_AUDIT)


def test_moment_option_is_parsed_as_utc(spark, small, work_dir):
    small.write("silent_edits", [(1, at(5), "delete_film", "f1", None, None, None)])
    arguments = ["run", "documents_as_of", "--data", small.path]
    for film_count, as_of in ((5, "2024-06-04T23:59:59"), (4, "2024-06-05")):
        main([*arguments, "--moment", as_of, "--output", f"{work_dir}/{film_count}"])
        assert spark.read.parquet(f"{work_dir}/{film_count}").count() == film_count


def test_rejects_option_unsupported_by_job(small):
    with pytest.raises(SystemExit, match="link_audit takes no moment"):
        main(["run", "link_audit", "--data", small.path, "--moment", "2024-06-05"])
