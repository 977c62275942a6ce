import os
import tempfile

import pytest

from marquee.__main__ import main


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "recommend_batch" in capsys.readouterr().out.split()


def test_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
