"""TOML configuration for live feeds and their searches. See `feeds.example.toml`."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

from offerlake.protocol import DEFAULT_COUNTRY, DEFAULT_INDEX, DEFAULT_KEYWORD, SOURCES
from offerlake.sources.http import CallPolicy, ClientCredentials, Endpoint, HttpFeed
from offerlake.sources.lake import Lake


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for the live feeds and the searches to run on each."""

    endpoints: Mapping[str, Endpoint]
    policy: CallPolicy = CallPolicy()
    keywords: Sequence[str] = (DEFAULT_KEYWORD,)
    country: str = DEFAULT_COUNTRY
    index: str = DEFAULT_INDEX

    @classmethod
    def read(cls, path: str | Path) -> "FeedConfig":
        """Load a TOML file, expanding `${NAME}` in values from the environment so secrets stay out of the file."""
        settings = _expand_env_vars(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        feeds = settings.pop("feeds", {})
        if not feeds or not set(feeds) <= set(SOURCES):
            raise ValueError(
                f"{path} must describe [feeds.range], [feeds.paged] or both, and no other feed"
            )
        endpoints = {source: _build_endpoint(**feed) for source, feed in feeds.items()}
        return cls(endpoints, CallPolicy(**settings.pop("calls", {})), **settings)

    def open_feed(self, lake: Lake) -> HttpFeed:
        """Create a feed that calls the configured endpoints and records the calls in `lake`."""
        return HttpFeed(self.endpoints, lake, self.policy, self.country, self.index)


def _build_endpoint(
    url: str,
    headers: Mapping[str, str] | None = None,
    oauth2: Mapping[str, str] | None = None,
) -> Endpoint:
    return Endpoint(url, headers or {}, ClientCredentials(**oauth2) if oauth2 else None)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as missing:
        raise ValueError(f"The environment variable {missing} is not set") from None
