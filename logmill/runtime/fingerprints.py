"""Names for callables that tell apart what they were built from, and that outlast the process."""

import copyreg
import hashlib
from functools import partial
from types import BuiltinFunctionType, CodeType, FunctionType, ModuleType
from typing import Any

_PICKLE_PROTOCOL = 4
_PRIMITIVE_TYPES = (type(None), bool, int, float, complex, str, bytes)


def fingerprint(factory: Any) -> str:
    """``module:name`` of a callable, followed by a digest of all that is bound to it, if anything.

    That is the arguments of a partial, the state of an object or of a method's owner, and the
    constants, defaults and captured variables of a lambda or a nested function. Addresses and the
    order of sets and dictionaries play no part. Raises ``TypeError`` for what cannot be pickled.
    """
    named = factory
    while isinstance(named, partial):
        named = named.func
    name = _qualified_name(named if hasattr(named, "__qualname__") else type(named))
    return name if _is_importable(factory) else f"{name}-{_digest(factory, ())[:16]}"


def _qualified_name(value: Any) -> str:
    return f"{value.__module__}:{value.__qualname__}"


def _is_importable(value: Any) -> bool:
    if isinstance(value, BuiltinFunctionType):
        return isinstance(value.__self__, ModuleType)
    is_function = isinstance(value, FunctionType)
    return isinstance(value, type) or (is_function and "<" not in value.__qualname__)


def _digest(value: Any, enclosing: tuple[int, ...]) -> str:
    def each(members: Any) -> list[str]:
        return [_digest(member, (*enclosing, id(value))) for member in members]

    kind = type(value)
    if id(value) in enclosing:
        content = enclosing.index(id(value))
    elif kind in _PRIMITIVE_TYPES:
        content = value
    elif kind in (list, tuple):
        content = each(value)
    elif kind in (dict, set, frozenset):
        content = sorted(each(value.items() if kind is dict else value))
    else:
        content = each(_parts(value))
    return hashlib.sha256(ascii((kind.__name__, content)).encode()).hexdigest()


def _parts(value: Any) -> list:
    """What a value that is no plain container is made from."""
    if _is_importable(value):
        return [_qualified_name(value)]
    if isinstance(value, ModuleType):
        return [value.__name__]
    if isinstance(value, CodeType):
        return [value.co_consts, value.co_names]
    if isinstance(value, FunctionType):
        captured = [cell.cell_contents for cell in value.__closure__ or ()]
        known = (value.__globals__.get(name) for name in value.__code__.co_names)
        settings = [setting for setting in known if type(setting) in _PRIMITIVE_TYPES]
        defaults = [value.__defaults__, value.__kwdefaults__]
        return [_qualified_name(value), value.__code__, defaults, captured, settings]
    if isinstance(value, partial):
        return [value.func, value.args, value.keywords]
    reducer = copyreg.dispatch_table.get(type(value))
    recipe = reducer(value) if reducer else value.__reduce_ex__(_PICKLE_PROTOCOL)
    if isinstance(recipe, str):
        return [recipe]
    return [*recipe[:3], *(list(members or ()) for members in recipe[3:5])]
