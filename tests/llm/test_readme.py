import re
from pathlib import Path

import tractwise.llm


def test_readme_example_runs(spark, small_dir, tmp_path):
    readme = (
        Path(tractwise.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    shards_dir = str(tmp_path / "shards")
    exec(
        example.replace("/data/corpus", small_dir).replace("/data/shards", shards_dir),
        {},
    )
    assert 100 < spark.read.parquet(shards_dir).count() < 200
