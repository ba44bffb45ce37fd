SELECT cmplnt_num, latitude, longitude, census_tract FROM placed_complaints
