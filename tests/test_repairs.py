"""Tests for the repair jobs' master table updates and side outputs. All people and pages are synthetic."""

import pytest

from rosterloom import cli
from rosterloom.plans import batch_files, repairing
from rosterloom.queries import repairs
from rosterloom.queries.workspace import Workspace
from tests.datasets import timestamp_at, write_dataset
from tests.helpers import collect_rows

PAGES = {
    "https://u.example/ana": '<a href="MAILTO:Ana@u.example?cc=x@y.example"></a><a href=cy>Cy, "C" Jr</a>',
    "https://u.example/cy": '<h1>CY,  "C" Jr</h1> works here',
}


@pytest.fixture
def work(spark, tmp_path):
    model_call = {
        "call_id": 1,
        "run_id": 1,
        "model_name": "m",
        "called_at": timestamp_at(),
        "response": "Fit Alto",
    }
    data_dir = write_dataset(
        tmp_path / "data",
        roster=[
            {"row_id": 1, "website": " U.example/ana/"},
            *(
                {
                    "row_id": n,
                    "website": f"http://u.example/{n}",
                    "universidade": "North ",
                }
                for n in (2, 3)
            ),
        ],
        page_fetches=[
            {
                "fetch_id": n,
                "url": url,
                "fetched_at": timestamp_at(),
                "html": PAGES[url],
            }
            for n, url in enumerate(PAGES)
        ],
        model_calls=[model_call | {"website": "https://u.example/ana"}],
    )
    return Workspace(spark, data_dir, str(tmp_path / "work"))


def test_repairs_are_cumulative_and_idempotent(work):
    master = work.master()
    master.replace(master.read())
    command = [
        "repair",
        f"--master={master.path}",
        f"--data={work.data.folder}",
        f"--reports={work.folder}",
    ]
    assert cli.main(command) == 0
    repaired_row = collect_rows(
        master.read(), "row_id", "website", "universidade", "email", "fit"
    )[0]
    assert repaired_row == (
        1,
        "https://u.example/ana",
        "North",
        "ana@u.example",
        "Fit Alto",
    )
    versions = master.versions()
    assert cli.main(command) == 0
    assert master.versions() == versions


def test_recovery_does_not_undo_full_reset(work):
    master = work.master()
    master.replace(master.read().replace(" U.example/ana/", "https://u.example/ana"))
    log_dfs = map(work.data.table, ("model_calls", "saved_results"))
    recovery_df = repairing.recover_answers(master, *log_dfs, reset_at=timestamp_at())
    assert collect_rows(recovery_df, "row_id", "status", "fit")[0] == (
        1,
        "outdated",
        None,
    )


def test_proposals_can_be_ingested(spark, work):
    repairs.discover_professors(spark, work.data.folder, work.folder)
    assert (
        batch_files.ingest_folder(work.master(), work.path("proposals"), work.folder)
        == 1
    )
    assert collect_rows(work.master().read(), "professor", "website")[-1] == (
        'cy, "c" jr',
        "https://u.example/cy",
    )
