"""Spark jobs for tiling, enhancing and tracking satellite images."""

from tileloom.settings import HarvestRequest, ModelSettings, Settings, StoreLayout

__all__ = ["HarvestRequest", "ModelSettings", "Settings", "StoreLayout"]
__version__ = "0.1.0"
