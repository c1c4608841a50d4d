"""Check that the documentation examples run against the current code."""

import re
from pathlib import Path

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark, odd_dir, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    assert examples
    exec(
        "\n".join(examples), {"spark": spark, "data": odd_dir, "results": str(tmp_path)}
    )
