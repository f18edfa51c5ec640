import pickle
import subprocess
import sys
from types import SimpleNamespace

from zonalog.llm.license_templates import standard_templates
from zonalog.llm.licenses import LicenseMatcher
from zonalog.llm.sharing import broadcast_model

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
import pyarrow as pa
sys.modules["zonalog"] = None
print(pickle.load(sys.stdin.buffer).scan_all(pa.array(["All rights reserved."]))[0][0]["license"])
"""


def test_a_shared_model_runs_where_the_package_cannot_be_imported():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    sent = broadcast_model(session, LicenseMatcher(standard_templates(), 80))
    run = subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=sent,
        capture_output=True,
        check=True,
    )
    assert run.stdout.strip() == b"All-Rights-Reserved"
