"""Source table and star schema definitions: types, keys, constraints and storage layout."""
