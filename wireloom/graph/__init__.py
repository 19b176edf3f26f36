"""Graph algorithms on the account network, implemented as joins and aggregations over ``src`` and ``dst`` ids."""
