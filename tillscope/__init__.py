"""Order, promotion and customer analytics for an online shop, on Apache Spark."""

from tillscope.session import build_session
from tillscope.settings import Settings
from tillscope.shop import Shop

__all__ = ["Settings", "Shop", "build_session"]
