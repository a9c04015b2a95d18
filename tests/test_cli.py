import pytest

from rinkline import cli
from tests.builders import feed
from tests.comparing import values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.discover_jobs())


@pytest.mark.parametrize("job", ["live_xg_board"])
def test_resumable_jobs_require_path(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "data"])
    assert "required: --path" in capsys.readouterr().err


def test_model_jobs_parse_test_years_and_omit_unset_features_path():
    options = cli.build_parser().parse_args(
        ["train_base_models", "data", "--test-years", "2021", "2022"]
    )
    assert options.test_years == [2021, 2022] and "features_path" not in options
