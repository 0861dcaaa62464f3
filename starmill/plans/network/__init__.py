"""Graph analysis of the zone network, with zones as nodes and trip routes as edges."""
