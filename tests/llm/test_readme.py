from __future__ import annotations

import re
from pathlib import Path

import siftline.llm


def test_readme_example_runs(spark, data_dir, target):
    readme = Path(siftline.llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": data_dir, "target": target})
    assert (
        spark.read.parquet(f"{target}/shards").select("shard").distinct().count() == 16
    )
