import pytest

from garrigue import __main__ as command_line
from garrigue.jobs import JOBS
from garrigue.sources.output import JobOutput


def test_lists_all_jobs_with_descriptions(capsys):
    command_line.main([])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        JOBS
    )


def test_runs_job_with_parameters_and_saves_result(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master, settings: spark)
    path_args = ["--data", data_dir, "--out", out_dir]
    command_line.main(
        ["top_departments_share", *path_args, "--set", "limit=3", "--save"]
    )
    assert (
        JobOutput(spark, out_dir, "top_departments_share")
        .table("result")
        .read()
        .count()
        == 3
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["make_coffee"], "no job"),
        (["fire_clusters", "--data", "x", "--set", "radius=3"], "no parameter radius"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert complaint in capsys.readouterr().err
