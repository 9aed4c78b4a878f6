"""Tests for the command-line interface."""

import pytest

from stayscope.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and COMMANDS[command].__doc__.splitlines()[0] in capsys.readouterr().out
    )


def test_expected_failure_prints_single_line_error(spark, output, capsys):
    assert main(["train-tree", output, output]) == 1
    assert (
        capsys.readouterr().err
        == f"stayscope: no finished training sets under {output}\n"
    )
