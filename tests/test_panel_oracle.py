"""Feature-store jobs agree with their reference SQL on the source tables."""

import pytest

from carecast.plans import panel as P
from tests.compare import assert_same
from tests.conftest import duck_views

CASES = [
    (P.validate_vitals, P.VALIDATE_VITALS_SQL),
    (P.validate_incidents, P.VALIDATE_INCIDENTS_SQL),
    (P.validate_stays, P.VALIDATE_STAYS_SQL),
    (P.clean_incident_types, P.CLEAN_INCIDENT_TYPES_SQL),
    (P.stay_windows, P.STAY_WINDOWS_SQL),
    (P.resident_week_spine, P.RESIDENT_WEEK_SPINE_SQL),
    (P.vitals_per_timestamp, P.VITALS_PER_TIMESTAMP_SQL),
    (P.weekly_vitals, P.WEEKLY_VITALS_SQL),
    (P.incident_injury_counts, P.INCIDENT_INJURY_COUNTS_SQL),
    (P.incident_admission_links, P.INCIDENT_ADMISSION_LINKS_SQL),
    (P.incident_transfer_links, P.INCIDENT_TRANSFER_LINKS_SQL),
    (P.enriched_incidents, P.ENRICHED_INCIDENTS_SQL),
    (P.weekly_claims, P.WEEKLY_CLAIMS_SQL),
    (P.build_weekly_panel, P.BUILD_WEEKLY_PANEL_SQL),
    (P.facility_week_claims, P.FACILITY_WEEK_CLAIMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf_dir):
    import os
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same(job(spark, path), duck_views(path), sql)
