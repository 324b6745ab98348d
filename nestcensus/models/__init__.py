"""Estimation and prediction models. Each is fitted on aggregates and is deterministic."""


def subset(target_col: str, null_label: str) -> str:
    """Return SQL for an 80/20 train/test split by brood id; null targets get ``null_label``."""
    return (
        f"CASE WHEN {target_col} IS NULL THEN '{null_label}'"
        " WHEN broodid % 5 = 0 THEN 'test' ELSE 'train' END"
    )
