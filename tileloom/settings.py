"""Job configuration. The defaults are the values the service runs with."""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass, field
from datetime import date
from pathlib import Path

BLENDING_MODES = ("gaussian", "average", "none")
EDGE_RULES = ("clamped", "ragged")

# Job queue time limits, in seconds.
RUN_TIME_LIMIT = 7200
RESULT_RETENTION = 3600


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the tile enhancement model. See `tileloom.models.registry` for the available names.

    `network` selects the row of the `model_files` table that `enhance_images_pretrained` uses.
    """

    name: str = "filter"
    path: str | None = None
    device: str = "cpu"
    batch_size: int = 2
    network: str | None = None

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")


@dataclass(frozen=True)
class StoreLayout:
    """Directory layout of the result store, relative to its root. `log_dir=None` disables access logging."""

    input_dir: str = "/data/input"
    output_dir: str = "/data/output"
    metadata_dir: str = "/data/metadata"
    fallback_dir: str = "/app/data/local_output"
    jobs_dir: str = "/data/processed"
    scenes_dir: str = "/data/scenes"
    log_dir: str | None = "/logs/access"

    def __post_init__(self) -> None:
        for folder in astuple(self):
            if folder is not None and (
                not folder.startswith("/") or folder.endswith("/")
            ):
                raise ValueError(
                    f"a store folder must start with a slash and end without one: {folder!r}"
                )


@dataclass(frozen=True)
class Settings:
    """Settings for image validation, tiling, enhancement and blending.

    `task_pixels` only affects how work is distributed, never the result: an image whose tiles total more
    pixels than this is distributed across the cluster. By default the threshold is derived from the job size.
    """

    tile_size: int = 512
    overlap: int = 32
    edge: str = "clamped"
    blending: str = "gaussian"
    sigma_ratio: float = 0.5
    formats: tuple[str, ...] = ("tif", "tiff", "png", "jpg", "jpeg")
    min_size: int = 64
    max_size: int = 16384
    halve_metrics_above: int = 50_000_000
    task_pixels: int | None = None
    model: ModelSettings = field(default_factory=ModelSettings)
    layout: StoreLayout = field(default_factory=StoreLayout)

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.tile_size:
            raise ValueError("overlap must be at least 0 and smaller than tile_size")
        if self.edge not in EDGE_RULES:
            raise ValueError(f"edge must be one of {EDGE_RULES}")
        if self.blending not in BLENDING_MODES:
            raise ValueError(f"blending must be one of {BLENDING_MODES}")
        if self.sigma_ratio <= 0:
            raise ValueError("sigma_ratio must be positive")
        if not 1 <= self.min_size <= self.max_size:
            raise ValueError("min_size must be at least 1 and at most max_size")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON or YAML file keyed by field name. Missing keys use their defaults."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith((".yaml", ".yml")):
            try:
                import yaml
            except ImportError as error:
                raise ImportError(
                    "YAML settings need PyYAML; a JSON file needs nothing"
                ) from error
            config = yaml.safe_load(text) or {}
        else:
            config = json.loads(text)
        if "formats" in config:
            config["formats"] = tuple(
                extension.lower().lstrip(".") for extension in config["formats"]
            )
        config["model"] = ModelSettings(**config.get("model", {}))
        config["layout"] = StoreLayout(**config.get("layout", {}))
        return cls(**config)


@dataclass(frozen=True)
class HarvestRequest:
    """Search criteria for radar scenes. Both dates are inclusive; empty `areas` matches all areas."""

    start: date = date(2025, 9, 8)
    end: date = date(2025, 10, 24)
    product: str = "GRD"
    mode: str = "EW"
    pol: str = "DH"
    band: str = "Amplitude_HH"
    areas: tuple[str, ...] = ()
    max_scenes: int = 1000

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError("the period ends before it starts")


DEFAULT_SETTINGS = Settings()
DEFAULT_LAYOUT = StoreLayout()
DEFAULT_REQUEST = HarvestRequest()
