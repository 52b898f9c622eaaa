"""Fixed values of the flight workload."""

# The 26 raw columns of a flight file, in file order.
RAW_COLUMNS = [
    "record_id", "airline_code", "airline_name", "flight_number", "origin_airport",
    "destination_airport", "departure_datetime", "arrival_datetime", "duration_min", "status",
    "delay_min", "aircraft_type", "cabin_class", "seat", "passenger_id", "passenger_gender",
    "passenger_age", "passenger_nationality", "booking_datetime", "sales_channel",
    "payment_method", "ticket_price", "currency", "ticket_price_usd_est", "bags_total",
    "bags_checked",
]

# Airline catalogue: code -> official name.
AIRLINES = {
    "QZ": "Quetzal Air",
    "VX": "Volcan Airways",
    "MY": "Maya Sky",
    "LT": "Lago Transit",
    "CB": "Ceiba Jet",
    "PX": "Pacifico Express",
    "NR": "Norte Regional",
    "SA": "Sol Andino",
    "KT": "Kestrel Lines",
    "AZ": "Azul Costa",
    "HB": "Halcon Blanco",
    "RX": "Rio Expreso",
}

# Gender spellings (case-folded) -> code.
GENDERS = {"m": "M", "masculino": "M", "f": "F", "femenino": "F", "x": "X", "nobinario": "X"}

STATUSES = ["ON_TIME", "DELAYED", "CANCELLED", "DIVERTED"]

UNKNOWN_CHANNEL = "DESCONOCIDO"
UNKNOWN_NATIONALITY = "DESCONOCIDA"

# Row rules in evaluation order.
RULES = ["record_id", "airline", "airports", "status_timeline", "duration_delay", "passenger",
         "payment_price", "bags", "repeated_id"]
