"""Side reports of jobs: fitted parameters, metrics and counters.

Jobs return their main result as a DataFrame and publish secondary figures
(coefficients, error rates, dropped-row counts) here.  Reports are logged
and kept per job name for the rest of the process, so callers and tests can
read them after the job ran.
"""

from __future__ import annotations

import json
import logging

log = logging.getLogger("quarry")

_REPORTS: dict[str, dict] = {}


def report(job: str, **values) -> dict:
    entry = _REPORTS.setdefault(job, {})
    entry.update(values)
    try:
        log.info("%s: %s", job, json.dumps(values, default=str)[:2000])
    except Exception:  # values that do not serialise are still kept
        log.info("%s: %s", job, list(values))
    return entry


def last_report(job: str) -> dict:
    return dict(_REPORTS.get(job, {}))
