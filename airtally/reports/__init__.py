"""Reports built on the mart. Functions take either the full `mart` or the `spots` to report on."""
