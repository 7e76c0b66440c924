"""Single entry point for schedulers: run the stock job that is enabled in the settings."""

import logging
from collections.abc import Mapping

from bincard.jobs.current import refresh_current_stock
from bincard.jobs.outcome import Outcome
from bincard.jobs.snapshots import publish_goods_snapshot, publish_part_snapshot
from bincard.run import Run
from bincard.sinks.store import Store
from bincard.sources.tables import Tables

log = logging.getLogger(__name__)

# The job for each switch, in order of precedence, and the exact value that enables a switch.
JOBS_BY_SWITCH = {
    "realtime": refresh_current_stock,
    "morning": publish_part_snapshot,
    "goods": publish_goods_snapshot,
}
SWITCH_ON = "TRUE"


def launch_selected_job(
    switches: Mapping[str, str], tables: Tables, store: Store, run: Run
) -> tuple[str, Outcome] | None:
    """Run only the first enabled job. Return its name and outcome, or None if no job is enabled."""
    job = next(
        (
            job
            for switch, job in JOBS_BY_SWITCH.items()
            if switches.get(switch) == SWITCH_ON
        ),
        None,
    )
    if job is None:
        log.warning(
            "no job is selected: set one of %s to %s",
            ", ".join(JOBS_BY_SWITCH),
            SWITCH_ON,
        )
        return None
    extra_args = (run.company, run.sites) if job is publish_goods_snapshot else ()
    log.info("starting %s for %s at %s", job.__name__, run.day, run.at)
    return job.__name__, job(tables, store, run.day, run.at, *extra_args)
