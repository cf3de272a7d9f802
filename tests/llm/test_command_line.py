import runpy


def test_cli_lists_and_runs_queries(spark, data_dir, monkeypatch, capsys):
    for args in ([], ["chat_examples", "--data", data_dir, "--show", "1"]):
        monkeypatch.setattr("sys.argv", ["garrigue.llm", *args])
        runpy.run_module("garrigue.llm", run_name="__main__")
    stdout = capsys.readouterr().out
    assert "simhash_components" in stdout and "loss_start" in stdout
