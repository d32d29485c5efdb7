"""Add a feature to a live feature store."""

from dataclasses import replace
from datetime import datetime

from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.jobs.sync import sync_view
from featureloom.operators.features import Logs
from featureloom.operators.point_in_time import with_added_features
from featureloom.plans.spec import DistinctCount
from featureloom.sources.files import recover_interrupted_replace
from featureloom.sources.scratch import materialize


def roll_out_feature(
    store: FeatureStore, feature: DistinctCount, now: datetime, logs: Logs | None = None
) -> list[JobResult]:
    """Backfill `feature` across the stored history, register it, and sync every view.

    Values are computed as of each row's feature time. The feature is registered only after the new
    history is written, and readers using the old spec never see the column. An interrupted run is
    always safe to retry. `logs` defaults to the store's logs, which later builds and loads use to
    populate the feature.
    """
    current_store = store.reopened()
    extended_store = replace(store, spec=current_store.spec.with_feature(feature))
    recover_interrupted_replace(store.spark, store.history.path)
    logs = logs or {feature.log: store.log(feature.log).read()}
    backfilled = with_added_features(
        extended_store.spec, current_store.history.read(), logs, [feature]
    )
    written = {
        extended_store.spec.history.name: extended_store.history.reload(
            materialize(backfilled)
        )
    }
    extended_store.register(feature)
    sync_results = [
        sync_view(extended_store, now, view) for view in extended_store.spec.views
    ]
    return [
        JobResult("roll-out", written, details={"feature": feature.name}),
        *sync_results,
    ]
