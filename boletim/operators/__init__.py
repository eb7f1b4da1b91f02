"""Generic relational steps and the current-revision logic of the panel."""
from boletim.operators.relational import (
    first_distinct, group_max, peak, preview, project_alias, sort_by, top_k,
)
from boletim.operators.revisions import (
    PLACE_KEYS, current_panel, latest_per_place, with_place, with_report_date,
)

__all__ = [
    "first_distinct", "group_max", "peak", "preview", "project_alias", "sort_by", "top_k",
    "PLACE_KEYS", "current_panel", "latest_per_place", "with_place", "with_report_date",
]
