"""Fixed arguments for running jobs against an export."""

from datetime import UTC, datetime

from tarn.model import Field, Hour

LOAD_TIME = datetime(2026, 10, 3, 6, tzinfo=UTC)
RERUN_TIME = datetime(2026, 10, 3, 7, tzinfo=UTC)
HOUR_TO_REFINE = Hour(2026, 9, 30, 9)
RETENTION_CUTOFF = datetime(2026, 10, 2, tzinfo=UTC)
ROLLBACK_SINCE = datetime(2026, 9, 25, tzinfo=UTC)
FIRST_LINK_LOAD_BEFORE = datetime(2026, 9, 28, tzinfo=UTC).date()
COUNTRY = "Ukraine"
ERASED_DOMAIN = "qa.example"
BACKFILLED_FIELDS = (
    Field("username", "login.username"),
    Field("phone", "phone"),
    Field("postcode", "location.postcode"),
)
