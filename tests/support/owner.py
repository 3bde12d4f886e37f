"""Helpers that perform a lake owner's manual steps on temporary lakes created by tests."""

import shutil
from pathlib import Path

import pytest

from tarn import Lake
from tarn.plans.erasure import ErasureResult, ErasureIncomplete, erase_email_domain


def erase_and_verify(
    lake: Lake, domain: str, local_root: Path | None = None
) -> list[ErasureResult]:
    """Erase a domain, delete the replaced files as the job requires, and verify with a rerun."""
    with pytest.raises(ErasureIncomplete, match="_replaced") as exc_info:
        erase_email_domain(lake, domain)
    shutil.rmtree(Path(local_root or lake.root, "_replaced"))
    assert not any(result.n_removed for result in erase_email_domain(lake, domain))
    return exc_info.value.erased
