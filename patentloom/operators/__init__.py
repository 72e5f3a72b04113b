"""DataFrame transformations.

All operators assume skewed data, where a single key may account for a third of the rows. None sends an entire table
or group to one task, and any data that is collected or broadcast is either fixed in size or size-checked first.
"""
