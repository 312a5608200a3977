-- Point-of-sale phone repair of sender and recipient numbers.
SELECT stt_id, CASE WHEN left(sender_phone, 1) = '8' THEN '08' || substring(sender_phone, 2)
            WHEN left(sender_phone, 2) = '62' THEN '08' || substring(sender_phone, 3)
            WHEN left(sender_phone, 3) = '+62' THEN '0' || substring(sender_phone, 4)
            ELSE sender_phone END AS origin_phone, CASE WHEN left(recipient_phone, 1) = '8' THEN '08' || substring(recipient_phone, 2)
            WHEN left(recipient_phone, 2) = '62' THEN '08' || substring(recipient_phone, 3)
            WHEN left(recipient_phone, 3) = '+62' THEN '0' || substring(recipient_phone, 4)
            ELSE recipient_phone END AS destination_phone FROM waybill
