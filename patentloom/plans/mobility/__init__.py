"""Inventor moves between locations and organizations, inferred from consecutive patents."""

from patentloom.plans.mobility.moves import (
    inventor_county_moves,
    recent_state_move_shares,
    state_migration_matrix,
    state_move_core_matrix,
)
from patentloom.plans.mobility.organizations import (
    organization_attraction_trend,
    organization_attractiveness,
)

__all__ = [
    "inventor_county_moves",
    "organization_attraction_trend",
    "organization_attractiveness",
    "recent_state_move_shares",
    "state_migration_matrix",
    "state_move_core_matrix",
]
