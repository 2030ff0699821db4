"""Registry of built-in queries, keyed by name."""

import inspect

from tripflow.plans import (
    bronze,
    evaluation,
    geography,
    gold,
    quotes,
    silver,
    streams,
    tracking,
    training,
)

# Every public function defined in these modules is registered as a query.
QUERIES = {
    name: member
    for module in (
        bronze,
        silver,
        gold,
        geography,
        quotes,
        evaluation,
        training,
        tracking,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
