SELECT * FROM {decoded(bus_messages)}
