from pathlib import Path
from urllib.parse import urlparse

import pytest

from waybill.analytics import jobs as analytics
from waybill.learning import jobs as learning
from waybill.sources.folders import shared_root


@pytest.mark.parametrize(
    "job",
    [
        analytics.fleet_sharing_pools,
        analytics.vehicle_double_bookings,
        learning.delivery_anomaly_scores,
        learning.forecast_zone_volume,
        learning.predict_delivery_duration,
    ],
)
def test_job_cleans_up_scratch_folders_except_its_result(spark, sample_data, job):
    def list_scratch_folders() -> set[Path]:
        folders = Path(shared_root(spark), "waybill").glob("*")
        return {path for path in folders if path.name.startswith(("rows-", "scratch-"))}

    folders_before = list_scratch_folders()
    result_df = job(spark, str(sample_data / "sf0.001"))
    (result_folder,) = list_scratch_folders() - folders_before
    assert {Path(urlparse(file).path).parent for file in result_df.inputFiles()} == {
        result_folder
    }
    assert result_df.count() > 0
