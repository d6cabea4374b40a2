"""Column expressions: strict JSON body decoding, zone-independent time math, text helpers."""
