from __future__ import annotations

import re
from pathlib import Path


def test_readme_examples_run(spark, data_dir, target, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (tmp_path / "uploads").mkdir()
    namespace = {
        "data_dir": data_dir,
        "target": target,
        "uploads": str(tmp_path / "uploads"),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("4411", "Northwind Store", "quarantined", "delivery")
    )
