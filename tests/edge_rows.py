"""A ten-row spec-sheet table with nulls, ties, padding and bad text.

All rows are made up for the tests; they exercise quoting, missing-value
tokens, unparsable figures, a zero divisor, padded and separator-less
segments, a null brand and ties on the record figures.
"""

EDGE_CSV = '''row_id,brand,model,top_speed_kmh,battery_capacity_kWh,number_of_cells,torque_nm,efficiency_wh_per_km,range_km,acceleration_0_100_s,fast_charging_power_kw_dc,fast_charge_port,towing_capacity_kg,cargo_volume_l,seats,segment,length_mm,width_mm,height_mm,car_body_type,scraped_at
0,Volta,City,150,40,96,200,140,250,9.0,50,CCS,0,200,4,B - Compact,4000,1750,1500,Hatchback,2025-01-01T00:00:00Z
1,Volta,"Tour ""L"", 4x4",200,80,192,500,160,500,5.0,150,CCS,1500,500,5," JC - Medium ",5000,2000,1600,SUV,2025-01-02T00:00:00Z
2,Volta,Sport,250,100,,900,200,500,3.0,250,CCS,,400,4,F - Luxury,5000,2000,1400,Sedan,2025-01-03T00:00:00Z
3,Ion,One,130,30,72,120,120,200,12.0,,,0,10 boxes,4,B - Compact,3700,1650,1500,Hatchback,2025-01-04T00:00:00Z
4,Ion,Two,160,60,N/A,,150,350,8.0,100,OTHER,750,380,5,JC - Medium,4400,1800,1600,SUV,2025-01-05T00:00:00Z
5,Orion,GT,250,90,400,800,180,450,3.0,200,CCS,,350,4,F - Luxury - Long,4900,1950,1380,Coupe,2025-01-06T00:00:00Z
6,Orion,Van,140,70,216,300,260,,13.0,101,CCS,1000,1200,9,N,5300,1950,1900,Van,2025-01-07T00:00:00Z
7,Nord,Solo,180,75,288,400,165,425,6.5,120,CCS,1200,450,5,JC - Medium,4600,1880,1620,SUV,2025-01-08T00:00:00Z
8,Zed,Proto,170,0,,350,155,300,7.5,80,ccs,500,300,5,B-Compact,4200,1800,0,Hatchback,2025-01-09T00:00:00Z
9,,Mule,160,50,108,250,150,320,8.5,90,CCS,0,310,5,,4100,1780,1550,Hatchback,2025-01-10T00:00:00Z
'''

# Questions over the brands of the table above, made up for the tests, with
# the intent each one must get.
EDGE_QUESTIONS = [
    (0, " ", "help"),
    (1, "Nord or Volta?", "compare_brands"),
    (2, "Tell me about VOLTA", "brand_profile"),
    (3, "Which brand has the shortest range?", "brands_by_range"),
    (4, "max range", "max_range"),
    (5, "worst range", "min_range"),
    (6, "fastest brand", "brands_by_speed"),
    (7, "brand with the biggest battery", "brands_by_battery"),
    (8, "top speed", "max_speed"),
    (9, "0-100 time", "min_acceleration"),
    (10, "largest battery", "max_battery"),
    (11, "smallest battery", "min_battery"),
    (12, "least efficient", "least_efficient"),
    (13, "most efficient", "most_efficient"),
    (14, "does battery size affect range", "range_battery_corr"),
    (15, "rank the brands", "top_brands"),
    (16, "show each segment", "segments"),
    (17, "how do they charge", "charging"),
    (18, "hello", "snapshot"),
    (19, "fastest charging", "max_speed"),
    (20, "lowest speed", "max_speed"),
    (21, "at least 400 km range", "min_range"),
    (22, "which brand is slowest", "snapshot"),
    (23, "Orion", "compare_brands"),
    (24, "lowest consumption", "brand_profile"),
]
