"""Data lake paths for job outputs."""

from dataclasses import dataclass

from tripflow.sources.storage import join_path


@dataclass(frozen=True)
class Lake:
    """Directories for the silver table, gold tables, model registry and run log."""

    silver_dir: str
    gold_dir: str
    registry_dir: str
    log_dir: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a ``Lake`` with the default directory layout under ``root``."""
        return cls(
            *(
                join_path(root, name)
                for name in ("silver", "gold", "registry", "run_log")
            )
        )
