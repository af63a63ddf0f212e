import os
import subprocess
import sys
from pathlib import Path

import tillbook
from tillbook.llm.batches import slice_by_size

APPLICATION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tillbook.llm.licenses import scan_licenses
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print(scan_licenses(spark.sql("SELECT 'CC0 1.0 Universal' AS text")).first().licenses[0].license)
"""


def test_slices_cover_all_items_and_exceed_limit_by_at_most_one_item():
    sizes = [3, 0, 4, 25, 1, 9, 9]
    assert [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)] == [
        [3, 0, 4, 25],
        [1, 9],
        [9],
    ]
    assert not list(slice_by_size([], 10))


def test_runs_without_library_installed_on_workers(tmp_path):
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(tillbook.__file__).parents[1]),
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=environment, timeout=300
    )
    assert stdout.split()[-1] == b"CC0-1.0"
