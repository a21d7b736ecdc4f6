"""Plugins: user-supplied models, extractors and recognizers for jobs.

A plugin is specified as a string so that it can be passed on the command line: either
``package.module:factory?option=value`` or the short name of a built-in plugin. Python callers can also pass the
factory directly. Each task calls the factory once, with the options as keyword arguments, and reuses the result for
all of its rows.
"""

import pkgutil
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import parse_qsl

Plugin = str | Callable[[], Callable]


def resolve(
    plugin: Plugin, built_in: Mapping[str, Callable] | None = None
) -> Callable[[], Callable]:
    """Resolve ``plugin`` to a factory with its options bound. An unknown plugin raises before any task runs."""
    if not isinstance(plugin, str):
        return plugin
    name, _, options = plugin.partition("?")
    if built_in and name in built_in:
        factory = built_in[name]
    elif ":" in name:
        factory = pkgutil.resolve_name(name)
    else:
        raise ValueError(
            f"unknown plug-in {name!r}: use 'module:factory' or one of {sorted(built_in or ())}"
        )
    return partial(factory, **dict(parse_qsl(options, keep_blank_values=True)))


def get_plugin_name(plugin: Plugin) -> str | None:
    """Return the string that identifies the plugin in stored tables, or ``None`` if it is a factory."""
    return plugin if isinstance(plugin, str) else None
